import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    random_words,
    table,
)
from touchline.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from touchline.llm.wu_manber import WuManber
from touchline.operators.skew import BROADCAST_LIMIT_SETTING

QUESTION = random_words("question", 30)
OTHER = random_words("other", 13)
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[10:25])),
    (9, "very same row"),
    (2, " ".join(OTHER)),
    (2, " ".join(OTHER)),
    (3, "Again!"),
    (None, "two texts"),
    (4, None),
    (5, "?!"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "; ".join(QUESTION).upper()),
    (2, " ".join(random_words(2, 40) + QUESTION[3:16] + random_words(3, 40))),
    (3, " ".join(["x", *QUESTION[3:15], "x", *OTHER[:7]])),
    (4, " ".join(OTHER[7:])),
    (5, " ".join(random_words(5, 247) + OTHER)),
    (6, " ".join(random_words(6, 248) + OTHER)),
    (7, " ".join(random_words(7, 60_000) + QUESTION)),
]


def make_benchmark(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string()).coalesce(1)


def reference_contamination(text):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    words = tokenize(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(text)) for item_id, text in BENCHMARK_ITEMS
    ):
        width = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_item_ids - {None})),
        len(hit_positions),
        contaminated,
    )


@settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 9), st.integers(0, 1500))
def test_wu_manber_matches_brute_force(seed, width, length):
    rng = np.random.default_rng(seed)
    source = rng.integers(0, 3, 30)
    symbols = rng.integers(0, 3, length)
    starts = np.arange(0, 20, 3)
    expected = [
        (position, pattern_id)
        for position in range(length - width + 1)
        for pattern_id, start in enumerate(starts)
        if symbols[position : position + width].tolist()
        == source[start : start + width].tolist()
    ]
    assert sorted(zip(*WuManber(source, starts, width).find(symbols))) == expected


def test_shift_table_skips_nearly_all_positions():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 500, 2000), np.arange(1900), 13)
    assert len(matcher.stops(rng.integers(0, 500, 100_000))) < 100


@pytest.mark.parametrize("max_part_bytes", [ContaminationRule.max_part_bytes, 150])
def test_contamination_matches_brute_force_in_single_or_multiple_passes(
    spark, max_part_bytes
):
    rule = ContaminationRule(max_part_bytes=max_part_bytes)
    actual_df = find_contamination(
        make_corpus(spark, ROWS, 1), make_benchmark(spark, BENCHMARK_ITEMS), rule
    ).drop("text_key")
    assert sort_rows(actual_df.collect()) == sort_rows(
        (doc_id, *reference_contamination(text)) for doc_id, text in ROWS
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs = make_corpus(spark, ROWS)
    clean_df = drop_contaminated(docs, make_benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.dtypes == docs.dtypes
    expected = [
        row
        for row in ROWS
        if row[0] not in (1, 2, 5, 906, 907) and row[1] != "two texts"
    ]
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(expected)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        drop_contaminated(
            make_corpus(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        make_corpus(spark, EDGE_CASE_ROWS), make_benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_hits_accumulate_across_benchmark_parts(spark, configure, broadcast_bytes):
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    questions = [
        [f"q{item_id}w{position}" for position in range(13)] for item_id in range(4)
    ]
    benchmark_df = table(
        spark,
        list(enumerate(map(" ".join, questions))),
        item_id=pa.int64(),
        text=pa.string(),
    )
    docs = make_corpus(
        spark,
        [(n, " ".join(sum(questions[:n], random_words(n, 900)))) for n in range(5)]
        + [(None, None)],
    )
    clean_df = drop_contaminated(
        docs, benchmark_df, ContaminationRule(max_part_bytes=100)
    )
    assert clean_df.dtypes == docs.dtypes
    assert sort_rows(clean_df.select("doc_id").collect()) == sort_rows(
        zip([0, 1, 2, 3, None])
    )


def test_drop_contaminated_uses_one_scan_one_udf_and_no_shuffle(spark, tmp_path):
    make_corpus(spark, EDGE_CASE_ROWS).write.parquet(str(tmp_path / "docs"))
    benchmark_df = table(spark, [(1, "one id")], item_id=pa.int64(), text=pa.string())
    clean_df = drop_contaminated(
        spark.read.parquet(str(tmp_path / "docs")), benchmark_df
    )
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert [
        plan.count(node) for node in ("FileScan", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        row for row in EDGE_CASE_ROWS if row[1] != "one id"
    )
