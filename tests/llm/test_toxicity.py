"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

import math
import random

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
from touchline.llm import levenshtein
from touchline.llm.levenshtein import LexiconTrie
from touchline.llm.toxicity import LexiconRule, fit_toxicity, score_toxicity

INSULTS = ("blockhead", "nitwit", "тупица")
THRESHOLD = 0.7


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def random_text_with(seed, extra_words):
    words = random_words(seed, 80)
    rng = random.Random(seed)
    for index in rng.sample(range(80), 3):
        words[index] = rng.choice(extra_words)
    return " ".join(words)


def make_labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text_with(n, INSULTS if n % 5 == 0 else ["blockade", "ba"]))
        for n in range(300)
    ]
    rows += [(n, f"{rows[0][1]} bystander {n}") for n in range(1000, 1100)]
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 1000)) for doc_id, _ in rows]
    edge_case_labels = [
        (None, 1),
        (900, 0),
        (901, 1),
        (903, None),
        (904, 7),
        (907, 0),
        (907, 0),
        (908, 0),
        (5, 0),
        (123456, 1),
    ]
    return fit_toxicity(
        make_corpus(spark, rows + EDGE_CASE_ROWS),
        make_labels(spark, labels + edge_case_labels),
    )


def score_texts(spark, model, *texts):
    return sorted(
        score_toxicity(make_corpus(spark, list(enumerate(texts))), model).collect()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.text("abé🙂", max_size=6), st.integers(0, 3), max_size=8),
    st.lists(st.text("abcé🙂", max_size=8), max_size=20),
    st.sampled_from([8, 2**20]),
)
def test_trie_search_matches_brute_force_edit_distance(terms, words, batch_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(levenshtein, "_WORK_AT_ONCE", batch_size)
        actual = LexiconTrie(list(terms), list(terms.values())).search(
            pa.array(words, pa.string())
        )
    pairs = (
        (w, t, edit_distance(word, term), terms[term])
        for w, word in enumerate(words)
        for t, term in enumerate(terms)
    )
    assert sorted(zip(*actual)) == [
        (w, t, edits) for w, t, edits, max_edits in pairs if edits <= max_edits
    ]


def test_lexicon_contains_only_insults_despite_near_duplicate_toxic_documents(model):
    assert sorted(model.lexicon.terms.to_pylist()) == sorted(INSULTS)


def test_classifies_held_out_texts_including_misspellings(spark, model):
    misspellings = ["BL0CKHEAD", "blokhed", "n*twit", "nittwit", "1itwit", "Тупитца"]
    cases = [(INSULTS, True), (misspellings, True), (["blockade", "knitting"], False)]
    scored = score_texts(
        spark,
        model,
        *(
            random_text_with(-n, extra_words)
            for extra_words, _ in cases
            for n in range(500, 520)
        ),
    )
    assert [row.score >= THRESHOLD for row in scored] == [
        toxic for _, toxic in cases for _ in range(20)
    ]
    assert all(
        hit.edits == edit_distance(hit.word, hit.term)
        for row in scored
        for hit in row.hits
    )


def test_benign_word_within_one_edit_is_not_flagged(spark):
    rows = [
        (n, random_text_with(n, ["idiom" if n % 4 else "idiot"])) for n in range(60)
    ]
    fitted_model = fit_toxicity(
        make_corpus(spark, rows),
        make_labels(spark, [(n, int(n % 4 == 0)) for n in range(60)]),
    )
    assert [
        [hit.word for hit in row.hits]
        for row in score_texts(spark, fitted_model, "an idiom", "an idi0t")
    ] == [[], ["idi0t"]]


def test_context_window_distinguishes_mention_from_abuse(spark, model):
    filler = " ba" * 9
    log_odds = {
        "such a nitwit": 2,
        "You nitwit!": 4,
        "nitwit—blockhead": 2.5,
        "the word nitwit is rude": -1,
        'the sign read "go home, you nitwit."': -3,
        "she said “nitwit”": -6,
        "il a dit « quel nitwit » hier": -3,
        "er sagte »nitwit« und „ba“": -3,
        '"ba" nitwit "ko"': 2,
        f'said "ba{filler} nitwit{filler}" you': 2,
    }
    scored = score_texts(spark, model, *log_odds)
    assert [row.hits[0].abuse for row in scored] == pytest.approx(
        [1 / (1 + math.exp(-x)) for x in log_odds.values()]
    )
    assert scored[1].score >= THRESHOLD > max(row.score for row in scored[3:8])


def test_score_is_logistic_function_of_hits_and_depends_only_on_text(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join([*random_words(1, 30_000), "nitwits"])),
        (2, '"'),
        (3, 'nitwit"'),
    ]
    weights = dict(zip(model.lexicon.terms.to_pylist(), model.lexicon.weights))

    def expected_row(doc_id, text):
        hit_weight = {1: weights["nitwit"][1], 3: weights["nitwit"][0]}.get(
            doc_id, 0
        ) / (1 + math.exp(-2))
        features = (
            1,
            math.log1p(hit_weight),
            math.log1p(100 * hit_weight / (len((text or "").split()) + 20)),
        )
        return doc_id, pytest.approx(1 / (1 + math.exp(-model.coefficients @ features)))

    scored = score_toxicity(make_corpus(spark, rows, 1), model).collect()
    assert sort_rows(row[:2] for row in scored) == sort_rows(
        expected_row(*row) for row in rows
    )
    assert [row.hits[0][:4] for row in scored if row.doc_id == 1] == [
        (30_000, "nitwits", "nitwit", 1)
    ]


def test_uses_only_seed_terms_without_labels(spark):
    untrained_model = fit_toxicity(
        make_corpus(spark, []),
        make_labels(spark, []),
        LexiconRule(seed_terms=["Nitwit"]),
    )
    assert [
        row.score >= THRESHOLD
        for row in score_texts(spark, untrained_model, "you nitw1t", "you blockhead")
    ] == [True, False]
    assert score_toxicity(make_corpus(spark, []), untrained_model).collect() == []
    single_class_model = fit_toxicity(
        make_corpus(spark, [(1, "a b"), (2, "a c")]),
        make_labels(spark, [(1, 1), (2, 1)]),
    )
    assert score_texts(spark, single_class_model, "a b")[0].score < THRESHOLD
