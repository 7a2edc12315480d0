import re
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    random_words,
    table,
    with_conflicting_columns,
)
from touchline.llm import divergence
from touchline.llm.divergence import DivergenceRule, audit_sources
from touchline.operators.skew import BROADCAST_LIMIT_SETTING

ROWS = [
    *(
        ("en", f"source {n % 9}", " ".join(random_words(n, 20 + 9 * (n % 9))).title())
        for n in range(60)
    ),
    *(("en", "hot", "the same page, again and again") for _ in range(40)),
    *(
        (lang, source, text)
        for _, text in EDGE_CASE_ROWS
        for lang, source in ((None, None), ("", "Ｚ"), ("", "\U0001f600"))
    ),
    ("en", "long", " ".join(random_words("long", 30_000))),
    ("en", "wordless", "12 + 3"),
    *(("bare", source, "twice only") for source in "ab"),
    *(("alone", "only", "a b") for _ in range(3)),
]


def make_documents(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, lang=pa.string(), source=pa.string(), text=pa.string())
    )


def reference_divergence(rows, rule):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    def compute_smoothed_shares(counts, vocabulary):
        total = sum(counts[term] + rule.smoothing for term in vocabulary)
        return {
            term: 1 + 10**9 * (counts[term] + rule.smoothing) // total
            for term in vocabulary
        }

    def rank_descending(scores):
        sorted_entries = sorted(
            scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
        )
        return [(*entry, rank) for rank, entry in enumerate(sorted_entries, 1)]

    for lang in {lang or "" for lang, _, _ in rows}:
        docs = [
            (source or "", tokenize(text))
            for doc_lang, source, text in rows
            if (doc_lang or "") == lang
        ]
        doc_freq = Counter(term for _, terms in docs for term in set(terms))
        vocabulary = [term for term in doc_freq if doc_freq[term] >= rule.min_documents]
        counts = {
            name: Counter(
                t for doc_source, terms in docs if doc_source == name for t in terms
            )
            for name in dict(docs)
        }
        q, shares_by_source = compute_smoothed_shares(
            sum(counts.values(), Counter()), vocabulary
        ), {n: compute_smoothed_shares(counts[n], vocabulary) for n in counts}
        for source, p in shares_by_source.items():
            pair_scores = {
                n: sum((p[t] - o[t]) ** 2 // o[t] for t in vocabulary)
                for n, o in shares_by_source.items()
                if n != source
            }
            term_scores = {
                t: (p[t] - q[t]) ** 2 // q[t]
                for t in vocabulary
                if counts[source][t] and p[t] > q[t]
            }
            yield from (
                (lang, source, "pair", *entry) for entry in rank_descending(pair_scores)
            )
            yield from (
                (lang, source, "term", *entry)
                for entry in rank_descending(term_scores)[: rule.top_terms]
            )


def test_audit_matches_brute_force(spark):
    assert sort_rows(audit_sources(make_documents(spark, ROWS)).collect()) == sort_rows(
        reference_divergence(ROWS, DivergenceRule())
    )


def test_audit_is_unaffected_by_hash_collisions_small_tiles_and_shuffle_joins(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(divergence, "TILE_TERMS", 500)
    monkeypatch.setattr(divergence, "TILE_SOURCES", 3)
    configure(BROADCAST_LIMIT_SETTING, 0)
    rule = DivergenceRule(min_documents=2, smoothing=3, top_terms=30, digest_bits=9)
    assert sort_rows(
        audit_sources(make_documents(spark, ROWS), rule).collect()
    ) == sort_rows(reference_divergence(ROWS, rule))


def test_shares_stay_exact_for_counts_in_the_trillions(spark):
    count = 3 * 10**12 + 1
    total = 10**14 + 7
    n_terms = 10**9
    df = spark.range(1).select(lit(n_terms).alias("n_terms"))
    share = df.select(DivergenceRule().share(lit(count), lit(total))).first()[0]
    assert share == 1 + 10**9 * (count + 1) // (total + n_terms)


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(make_documents(spark, [])).collect() == []
