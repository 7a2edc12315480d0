import math
import re
import time
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    random_words,
    table,
    tokenize_words,
)
from touchline.llm.quality import (
    QualityRules,
    drop_low_quality,
    fit_log_ratios,
    evaluate_quality,
    text_measures,
    get_trusted_doc_ids,
)
from touchline.operators.skew import BROADCAST_LIMIT_SETTING


def ids(spark, doc_ids):
    return table(spark, [(doc_id,) for doc_id in doc_ids], doc_id=pa.int64())


def run_quality_checks(spark, rows, trusted_ids, rules=QualityRules()):
    docs = make_corpus(spark, rows)
    return evaluate_quality(
        docs, fit_log_ratios(docs, ids(spark, trusted_ids), rules), rules
    )


def reference_metrics(text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_text_metrics_match_reference(spark):
    sample_text = "a b c #\n \na b c #\n \na b c #\r\nab c"
    assert reference_metrics(sample_text) == (14, 15, 3, 1, 12)
    rows = [
        *EDGE_CASE_ROWS,
        (1, sample_text),
        (2, "a bc d ab c d"),
        (3, "\n".join(random_words(3, 30_000))),
    ]
    actual = text_measures(make_corpus(spark, rows)).drop("text_key").collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many trigrams, about fifteen pairs collide on the hash bits used for sorting.
    unique_words = [f"w{n}" for n in range(500_000)]
    actual = text_measures(
        make_corpus(spark, [(1, " ".join(unique_words + unique_words[7:11]))])
    ).first()
    assert (actual.n_words, actual.n_repeat_words) == (500_004, 8)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    rows = [(1, "a b a"), (2, "a c"), (2, "a c"), (None, "b"), (4, None)]

    def extract_ngrams(text):
        return [
            *tokenize_words(text),
            *zip(tokenize_words(text), [*tokenize_words(text)[1:], None]),
        ]

    raw_counts = Counter(ngram for _, text in rows for ngram in extract_ngrams(text))
    target_counts = Counter(extract_ngrams("a b a"))
    log_ratios = {
        ngram: math.log(
            (target_counts[ngram] + 4)
            / (n * target_counts.total() / raw_counts.total() + 4)
        )
        for ngram, n in raw_counts.items()
    }
    actual = run_quality_checks(spark, rows, [1, 1, None, 99]).collect()
    assert len(actual) == len(rows)
    for row in actual:
        ngrams = extract_ngrams(dict(rows)[row.doc_id])
        assert row.log_ratio == (
            pytest.approx(sum(map(log_ratios.get, ngrams)) / len(ngrams), abs=1e-6)
            if ngrams
            else None
        )


def test_drops_unlabelled_junk_and_toxic_text_but_keeps_unlabelled_prose(spark):
    def inject_insults(words):
        return [
            ("blockhead" if index % 40 == 0 else word)
            for index, word in enumerate(words)
        ]

    clean = [(n, " ".join(random_words(n, 120))) for n in range(300)]
    # Synthetic low-quality text: all caps, table cells, and prose with a repeated insult.
    all_caps = [(300 + n, "!! ".join(random_words(-n, 120)).upper()) for n in range(40)]
    table_cells = [(400 + n, " | ".join(random_words(-n, 60))) for n in range(10)]
    toxic = [
        (500 + n, " ".join(inject_insults(random_words(-n, 120)))) for n in range(40)
    ]
    single_insult = (600, " ".join([*random_words(600, 60), "blockhead"]))
    docs = make_corpus(
        spark,
        [
            *clean,
            *all_caps,
            *table_cells,
            *toxic,
            single_insult,
            clean[-1],
            (None, clean[0][1]),
            *EDGE_CASE_ROWS,
        ],
    )
    filtered = drop_low_quality(docs, ids(spark, range(150)))
    assert filtered.dtypes == docs.dtypes
    assert sort_rows(filtered.select("doc_id").collect()) == sort_rows(
        zip([*range(300), 600, 299, None])
    )


def test_only_base_rules_apply_without_trusted_documents(spark):
    unique_words = [f"w{n}" for n in range(60)]
    texts = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:15] + unique_words[:45],
        unique_words[:16] + unique_words[:44],
    ]
    actual = (
        run_quality_checks(
            spark, [(n, " ".join(words)) for n, words in enumerate(texts)], []
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.n_repeat_words, row.base_failed, row.kept, row.log_ratio) for row in actual
    ] == [
        (0, True, False, 0),
        (0, False, True, 0),
        (30, False, True, 0),
        (32, True, False, 0),
    ]


def test_log_ratios_are_unchanged_when_trusted_ids_exceed_broadcast_limit(
    spark, configure
):
    docs = make_corpus(
        spark,
        [*((n, " ".join(random_words(n, 60))) for n in range(20)), *EDGE_CASE_ROWS],
    )
    trusted_ids = ids(spark, [*range(8), 907, 907, None])
    broadcast_result = sort_rows(fit_log_ratios(docs, trusted_ids).collect())
    configure(BROADCAST_LIMIT_SETTING, 0)
    assert sort_rows(fit_log_ratios(docs, trusted_ids).collect()) == broadcast_result


def test_only_high_quality_non_toxic_documents_are_trusted(spark):
    rows = [(1, 1, 0), (2, 1, 1), (3, 0, 0), (4, None, 0), (5, 1, None)]
    labels = table(spark, rows, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32())
    assert get_trusted_doc_ids(labels).collect() == [(1,)]


def test_quality_results_match_reference(spark):
    rules = QualityRules(
        min_words=20, min_log_ratio=-0.3, foreign_ratio=3, max_foreign_share=0.05
    )
    rows = [
        (
            n,
            " ".join(
                random_words(n, 15 + n, ("ba", "ko")) + ["spam"] * (n % 9) * (n >= 20)
            ),
        )
        for n in range(60)
    ]
    ngrams = {
        n: [
            *tokenize_words(text),
            *zip(tokenize_words(text), [*tokenize_words(text)[1:], None]),
        ]
        for n, text in rows
    }
    raw_counts, target_counts = (
        Counter(ngram for n in range(n_docs) for ngram in ngrams[n])
        for n_docs in (60, 20)
    )
    ratios = {
        ngram: (target_counts[ngram] + 4)
        / (n * target_counts.total() / raw_counts.total() + 4)
        for ngram, n in raw_counts.items()
    }

    def apply_rules(doc_id, text):
        n_words, *_, n_repeat_words = reference_metrics(text)
        n_foreign = sum(ratios[word] <= 1 / 3 for word in tokenize_words(text))
        in_domain = sum(
            math.log(ratios[ngram]) for ngram in ngrams[doc_id]
        ) >= -0.3 * len(ngrams[doc_id])
        passed = (
            n_words >= 20
            and 2 * n_repeat_words <= n_words
            and in_domain
            and n_foreign <= max(1, n_words / 20)
        )
        return doc_id, n_foreign / n_words, passed

    actual = sorted(
        run_quality_checks(spark, rows, range(20), rules)
        .select("doc_id", "foreign_share", "kept")
        .collect()
    )
    assert actual == [apply_rules(*row) for row in rows]
    assert {row.kept for row in actual if row.foreign_share} == {True, False}


def test_filtering_results_adds_little_overhead_for_long_text(spark):
    results = run_quality_checks(spark, [(1, " ".join(random_words(1, 20_000)))], [1])

    def time_collect(df):
        start_time = time.perf_counter()
        assert len(df.collect()) == 1
        return time.perf_counter() - start_time

    baseline_seconds = time_collect(results)
    assert time_collect(results.where("kept")) < 3 * baseline_seconds + 2


def test_metrics_runtime_scales_linearly_on_repetitive_text(spark):
    def time_metrics(n_texts, n_words):
        docs = make_corpus(
            spark, [(n, "a b c d " * (n_words // 4)) for n in range(n_texts)]
        ).coalesce(1)
        start_time = time.perf_counter()
        assert [row.n_repeat_words for row in text_measures(docs).collect()] == [
            n_words
        ] * n_texts
        return time.perf_counter() - start_time

    baseline_seconds = time_metrics(200, 1000)
    assert time_metrics(1, 200_000) < 3 * baseline_seconds + 2


def test_duplicate_rows_across_partitions_each_get_a_result(spark):
    rows = (
        [(1, " ".join(random_words(1, 60)))] * 7
        + [(None, None)] * 5
        + [(2, " ")] * 4
        + [(3, "word")] * 3
    )
    docs = make_corpus(spark, rows).repartition(3)
    result_counts = Counter(
        evaluate_quality(docs, fit_log_ratios(docs, ids(spark, [1]))).collect()
    )
    actual = sorted(
        (n, row.doc_id, row.kept, row.foreign_share) for row, n in result_counts.items()
    )
    assert actual == [
        (3, 3, False, 0),
        (4, 2, False, None),
        (5, None, False, None),
        (7, 1, True, 0),
    ]


def test_out_of_vocabulary_words_are_neutral(spark):
    log_ratios = fit_log_ratios(
        make_corpus(spark, [(1, "a b"), (2, "c d")]), ids(spark, [1])
    )
    actual = evaluate_quality(make_corpus(spark, [(3, "e f g")]), log_ratios).first()
    assert (actual.log_ratio, actual.foreign_share) == (0, 0)


def test_physical_plan_has_no_python_udfs(spark):
    plan = (
        run_quality_checks(spark, EDGE_CASE_ROWS, [903])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Pandas|InArrow", plan)


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(make_corpus(spark, []), ids(spark, [1])).collect() == []
