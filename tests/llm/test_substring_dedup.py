import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    random_words,
    tokenize_words,
)
from touchline.llm.substring_dedup import (
    RepeatRule,
    drop_repeats,
    find_repeats,
    remove_repeats,
)
from touchline.operators.skew import BROADCAST_LIMIT_SETTING

PASSAGE = [f"p{n}" for n in range(200)]


def reference_substring_dedup(rows, min_words):
    def enumerate_ngrams(text):
        words = tokenize_words(text)
        return enumerate(zip(*(words[offset:] for offset in range(min_words))))

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update((ngram, doc_id) for _, ngram in enumerate_ngrams(text))
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate_ngrams(text)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed, words = {
            start + offset for start in starts for offset in range(min_words)
        }, tokenize_words(text)
        yield doc_id, len(words), len(removed), [
            word for index, word in enumerate(words) if index not in removed
        ]


def assert_matches_reference(spark, rows, rule):
    results = remove_repeats(make_corpus(spark, rows), rule).collect()
    actual = (
        (row.row.doc_id, row.n_words, row.n_removed, tokenize_words(row.text))
        for row in results
    )
    assert sort_rows(actual) == sort_rows(
        reference_substring_dedup(rows, rule.min_words)
    )


def test_spliced_passage_removal_matches_brute_force(spark):
    rng = random.Random(0)

    def make_spliced_text(seed):
        start = rng.randrange(120)
        return " ".join(
            random_words(seed, rng.randrange(30))
            + PASSAGE[start : start + rng.randint(45, 80)]
            + random_words(-seed, 9)
        )

    long_doc = random_words("long", 40_000)
    rows = [(rng.randrange(100), make_spliced_text(seed)) for seed in range(80)]
    rows += [
        (None, " ".join(PASSAGE)),
        (950, "again " * 50),
        (951, "again " * 49),
        *rows[:5],
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (960, " ".join(long_doc)),
        (961, "\n".join([*long_doc[100:20_000], "edit", *long_doc[20_000:]])),
    ]
    assert_matches_reference(spark, rows, RepeatRule())


@pytest.mark.parametrize("rule", [RepeatRule(7, 2), RepeatRule(7, 7)])
def test_dedup_with_tied_seeds_matches_brute_force_without_broadcast(
    spark, configure, rule
):
    configure(BROADCAST_LIMIT_SETTING, 0)
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(40))))
        for doc_id in range(150)
    ]
    assert_matches_reference(spark, rows, rule)


def test_matches_are_merged_into_maximal_repeats(spark):
    texts = {
        5: PASSAGE,
        6: ["new", *PASSAGE[10:150], "new", *PASSAGE[:49], "new", *PASSAGE[150:]],
    }
    actual = find_repeats(
        make_corpus(
            spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
        )
    )
    assert sorted(actual.drop("text_key").collect()) == [
        (6, 1, 141, 5),
        (6, 192, 242, 5),
    ]


def test_drop_repeats_preserves_schema_and_remaining_text(spark):
    passage = " ".join(PASSAGE[:50])
    rows = [
        (1, f"{passage} {passage}"),
        (2, f" Tïtle\n\n{passage}\n\tlast  line\n"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = make_corpus(spark, rows).withColumn("n_chars", lit(-1))
    deduplicated = drop_repeats(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(deduplicated.select("doc_id", "text", "n_chars").collect()) == [
        (*rows[0], -1),
        (2, " Tïtle\n\nlast  line\n", 19),
        (4, None, -1),
        (5, "", -1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeats(make_corpus(spark, [])).collect() == []


def test_non_numeric_n_chars_column_is_unchanged(spark):
    passage = " ".join(random_words("passage", 60))
    docs = make_corpus(spark, [(1, passage), (2, f"own {passage}")]).withColumnRenamed(
        "count", "n_chars"
    )
    actual = (
        drop_repeats(docs)
        .select("doc_id", "text", "n_chars")
        .orderBy("doc_id")
        .collect()
    )
    assert actual == [(1, passage, {1: "count"}), (2, "own ", {1: "count"})]
