import random
from itertools import combinations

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
from touchline.llm import near_dedup, shingles
from touchline.llm.near_dedup import (
    LSHForestConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from touchline.llm.shingles import (
    SimilarityConfig,
    links_across_components,
    build_shingle_sets,
)
from touchline.operators.skew import BROADCAST_LIMIT_SETTING
from touchline.session import save_step


def shingle_set(text, width):
    words = tokenize_words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def reference_clusters(rows, similarity):
    shingle_sets = {
        doc_id: shingle_set(text, similarity.shingle_words) for doc_id, text in rows
    }

    def is_similar(left, right):
        return left and 100 * len(left & right) >= similarity.min_percent * len(
            left | right
        )

    labels = reference_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    ]


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice("xyz")
    return words


def make_near_duplicate_rows():
    """Build rows with near-threshold variants, a long chain of edits, a shared passage and exact duplicates."""
    rng, base, revision, passage = (
        random.Random(0),
        random_words("base", 90),
        random_words("chain", 70),
        random_words("passage", 60),
    )
    texts = [apply_random_edits(base, rng.randrange(6), rng) for _ in range(250)] + [
        base
    ] * 40
    texts += [revision := apply_random_edits(revision, 1, rng) for _ in range(60)]
    texts += [passage + random_words(seed, rng.randrange(3, 40)) for seed in range(120)]
    texts += [
        random_words("long", 30_000),
        apply_random_edits(random_words("long", 30_000), 100, rng),
    ]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("similarity", "broadcast_bytes"),
    [(SimilarityConfig(4), 2**20), (SimilarityConfig(5, 70), 0)],
)
def test_components_match_brute_force(spark, configure, similarity, broadcast_bytes):
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    rows = make_near_duplicate_rows()
    actual = group_near_duplicates(make_corpus(spark, rows), similarity).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert sorted(actual.collect()) == reference_clusters(rows, similarity)


def test_multi_block_region_is_clustered_exactly_without_emitting_all_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "BLOCK_SHINGLES", 20_000)
    rows = make_near_duplicate_rows()
    similarity = SimilarityConfig()
    expected = reference_clusters(rows, similarity)
    schema = dict.fromkeys(("region", "doc_id", "n_shingles", "component"), pa.int64())
    members = table(
        spark,
        [(1, doc_id, n_shingles, doc_id) for doc_id, n_shingles, _ in expected],
        **schema,
    )
    shingle_sets = save_step(build_shingle_sets(make_corpus(spark, rows), similarity))
    edges = links_across_components(
        members, shingle_sets, similarity, save_step
    ).collect()
    assert reference_components(dict(rows), edges) == {
        doc_id: label for doc_id, _, label in expected
    }
    assert len(edges) < 8 * len(rows)


def test_lsh_forest_alone_finds_isolated_pairs(spark, monkeypatch):
    empty_edges = table(spark, [], high=pa.int64(), low=pa.int64())
    monkeypatch.setattr(near_dedup, "links_across_components", lambda *_: empty_edges)
    rng = random.Random(1)
    originals = [random_words(seed, 120) for seed in range(30)]
    rows = list(
        enumerate(
            map(
                " ".join,
                originals + [apply_random_edits(words, 1, rng) for words in originals],
            )
        )
    )
    actual = sorted(
        group_near_duplicates(make_corpus(spark, rows))
        .select("doc_id", "n_shingles", "component_id")
        .collect()
    )
    assert actual == reference_clusters(rows, SimilarityConfig())
    assert [row.component_id for row in actual] == [*range(30), *range(30)]


def test_templated_pages_scale_linearly_without_missing_edges(spark, monkeypatch):
    monkeypatch.setattr(shingles, "BLOCK_SHINGLES", 1000)
    assign_tiles = shingles._tiles
    assignments = []
    similarity = SimilarityConfig()
    monkeypatch.setattr(
        shingles,
        "_tiles",
        lambda *args: assignments.append(save_step(assign_tiles(*args)))
        or assignments[-1],
    )
    for n_pages in (50, 100):
        # Pages are about 75% similar, and share each of their four non-template passages with one other page.
        passage_seeds = [
            (2 * n, 2 * n + 1, 2 * ((n + 1) % n_pages), 2 * ((n + 7) % n_pages) + 1)
            for n in range(n_pages)
        ]
        pages = [
            random_words("template", 240)
            + [word for seed in seeds for word in random_words(seed, 12)]
            for seeds in passage_seeds
        ]
        rows = list(enumerate(map(" ".join, [*pages, pages[3][:-2], pages[9][1:]])))
        expected = reference_clusters(rows, similarity)
        schema = dict.fromkeys(
            ("region", "doc_id", "n_shingles", "component"), pa.int64()
        )
        members = table(
            spark,
            [(1, doc_id, n_shingles, doc_id) for doc_id, n_shingles, _ in expected],
            **schema,
        )
        shingle_sets = save_step(
            build_shingle_sets(make_corpus(spark, rows), similarity)
        )
        edges = links_across_components(
            members, shingle_sets, similarity, save_step
        ).collect()
        assert reference_components(dict(rows), edges) == {
            doc_id: label for doc_id, _, label in expected
        }
        assert set(edges) == {(n_pages, 3), (n_pages + 1, 9)}
    assert assignments[1].count() < 2.3 * assignments[0].count()


def test_keeps_one_row_per_cluster(spark):
    letters = "a b c d e f g h i j k l m n".split()
    at_threshold = (11, " ".join(letters[:12]).upper())
    below_threshold = (12, " ".join(letters[3:]))
    duplicates = [at_threshold, at_threshold, (950, " ONE\n"), (951, "again " * 5)]
    retained_rows = [
        (10, " ".join(letters)),
        below_threshold,
        (952, "one one"),
        (953, ""),
        (None, "one"),
        (954, "É"),
        (955, "é"),
    ]
    docs = make_corpus(spark, [*EDGE_CASE_ROWS, *duplicates, *retained_rows])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected_ids = {doc_id for doc_id, _ in EDGE_CASE_ROWS + retained_rows} - {None}
    assert sort_rows(deduplicated.select("doc_id").collect()) == sort_rows(
        zip([*expected_ids, None, None, None])
    )


def test_region_depth_is_maximum_allowed_by_miss_rate():
    assert [
        LSHForestConfig().region_depth(SimilarityConfig(5, percent))
        for percent in (60, 80, 95)
    ] == [2, 5, 8]
    with pytest.raises(ValueError, match="too few"):
        LSHForestConfig(n_trees=2).region_depth(SimilarityConfig())


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []
