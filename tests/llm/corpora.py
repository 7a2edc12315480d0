"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import create_map, lit

# Internal and output column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row text_key their_doc_id origin place seat shard slot anchors edges left n_words n_removed kept trusted "
    "training words bucket component region count score spans token_ids _key_hash odd.name "
    "tree key digest position width proof root leaf term part item value rank group_id toxic hits family"
).split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f "),
    (903, "one"),
    (904, "Ünï çödé ΟΔΟΣ İ é 漢字 🙂 \x00 x\x1fy   <|endoftext|> it's 1,234.5!"),
    (905, "x" * 3000),
    (906, "again " * 400),
    (-(2**62), "a very small id"),
    (2**62, "a very large id"),
    (907, "the very same row twice"),
    (907, "the very same row twice"),
    (908, "one id"),
    (908, "two texts"),
    (None, "no id at all"),
    (None, None),
]


def random_words(
    seed,
    n_words,
    syllables=(
        "ba",
        "ko",
        "ri",
        "ten",
        "mu",
        "sa",
        "lo",
        "vin",
        "de",
        "pra",
        "ol",
        "ny",
    ),
):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def tokenize_words(text, lower=False):
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def table(spark, rows, **column_types):
    columns = list(zip(*rows)) or [[] for _ in column_types]
    return spark.createDataFrame(
        pa.table(
            [pa.array(*pair) for pair in zip(columns, column_types.values())],
            list(column_types),
        )
    )


def make_corpus(spark, rows, partitions=3):
    """Build a documents DataFrame from (doc_id, text) rows, adding every conflicting column with an unexpected type."""
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string()).coalesce(partitions)
    )


def with_conflicting_columns(docs):
    return docs.select(
        "*",
        *(create_map(lit(1), lit(name)).alias(name) for name in CONFLICTING_COLUMNS)
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
