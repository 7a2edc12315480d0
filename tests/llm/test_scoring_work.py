"""Test that language-model scoring optimizations apply and preserve exact results. All text is synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, random_words, tokenize_words
from touchline.llm import context_counts, context_mixing, unigram
from touchline.llm.context_counts import unpack_page_values
from touchline.llm.context_mixing import HISTORY_BYTES, TextBlocks, MixingParams

TEXTS = [
    *(text for _, text in EDGE_CASE_ROWS),
    "  Two \t\n gaps ",
    "\0" * 9,
    "y" * 127,
    "y" * 128,
    " ".join(random_words(1, 400)),
]
COPY_COUNTS = np.resize([1, 0, 3, 2**33], len(TEXTS))


def make_pages(texts, copy_counts, params=MixingParams(), n_shards=3):
    return TextBlocks.of(pa.array(texts, pa.string())).pages(
        0, copy_counts, params, n_shards
    )


def test_counting_does_not_hash_contexts(monkeypatch):
    hashed_sizes = []
    original_numbered = context_counts.numbered
    for module in (context_counts, context_mixing):
        monkeypatch.setattr(
            module,
            "numbered",
            lambda values: hashed_sizes.append(values.size)
            or original_numbered(values),
        )
    assert len(make_pages(TEXTS, COPY_COUNTS)) == 9
    assert hashed_sizes == []


def test_pages_are_independent_of_input_order():
    assert make_pages(TEXTS, COPY_COUNTS).equals(
        make_pages(TEXTS[::-1], COPY_COUNTS[::-1])
    )


@pytest.mark.parametrize("orders", [(2, 4), (1, 7)])
def test_pages_match_reference_counts(orders):
    expected = Counter()
    for text, n_copies in zip(TEXTS, COPY_COUNTS.tolist()):
        data = (
            b"\n" * HISTORY_BYTES
            + " ".join(tokenize_words(text, lower=True)).encode()
            + b"\n"
        )
        for offset in range(HISTORY_BYTES, len(data)):
            gate = next(
                (
                    lag
                    for lag in range(HISTORY_BYTES)
                    if data[offset - 1 - lag] <= ord(" ")
                ),
                HISTORY_BYTES,
            )
            for predictor, length in enumerate((*orders, min(gate + 1, HISTORY_BYTES))):
                expected[
                    predictor, int.from_bytes(data[offset - length : offset + 1])
                ] += n_copies
    pages = make_pages(TEXTS, COPY_COUNTS, MixingParams(orders))
    predictors = np.repeat(pages["shard"].to_numpy() // 3, pages["n_pairs"].to_numpy())
    pairs = zip(predictors.tolist(), unpack_page_values(pages, "pairs", "u8").tolist())
    assert (
        Counter(dict(zip(pairs, unpack_page_values(pages, "counts", "i8").tolist())))
        == expected
    )


@pytest.mark.parametrize(
    "values",
    [[], [0], [5, 0, 5, 2**61 - 1], [5, 0, 5, 2**61], [2**64 - 1, 0, 2**63, 0]],
)
def test_factorize_sorted_is_exact_whether_or_not_indices_fit_in_low_bits(values):
    uniques, codes = context_counts.factorize_sorted(np.array(values, np.uint64))
    assert uniques.tolist() == sorted(set(values))
    assert uniques[codes].tolist() == values


def test_hash_collisions_do_not_merge_rare_word_counts(spark, monkeypatch):
    docs = make_corpus(spark, [(1, "aa bb bb"), (2, "aa cc dd"), (3, "bb ee")])

    def collect_scores():
        rows = unigram.unigram_scores(
            docs, col("doc_id") < 3, max_frequent_words=1
        ).collect()
        return {row.doc_id: (row.n_known, round(row.base_score, 9)) for row in rows}

    expected = collect_scores()
    assert [expected[doc_id][0] for doc_id in (1, 2, 3)] == [4, 4, 2]
    monkeypatch.setattr(F, "xxhash64", lambda column: F.length(column).cast("bigint"))
    assert collect_scores() == expected
