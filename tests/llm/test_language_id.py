import math
import random
import string
from collections import Counter
from itertools import pairwise, product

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
from touchline.llm.language_id import (
    N_BUCKETS,
    SMOOTHING,
    fit_language_model,
    predict_languages,
    viterbi,
)

# Syllables for four synthetic languages; the first two share some syllables, and the last two share a script.
SYLLABLES = {
    "aa": ("th", "ing", "ou", "sh", "er", "an"),
    "bb": ("ción", "ez", "rro", "lla", "er", "an"),
    "cc": ("ст", "ого", "ый", "на"),
    "dd": ("ї", "ння", "ць", "на"),
}


def text(language, seed, n_words):
    return " ".join(random_words(seed, n_words, SYLLABLES[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, text(language, seed, 80))
        for language in SYLLABLES
        for seed in range(10)
    ]
    return fit_language_model(
        table(
            spark,
            [*rows, (None, "zzz"), ("ee", None)],
            lang=pa.string(),
            text=pa.string(),
        )
    )


@settings(deadline=None)
@given(st.integers(0, 2**32), st.lists(st.integers(0, 5), min_size=1, max_size=4))
def test_viterbi_finds_optimal_path(seed, lengths):
    rng = np.random.default_rng(seed)
    scores = rng.integers(-6, 1, (sum(lengths), 3)).astype(np.float32)
    priors = np.array([0.0, -1.0, -2.0])
    scores[rng.random(len(scores)) < 0.3, 0] = -np.inf
    labels = viterbi(scores, np.array(lengths), priors, 2.5)

    def score_path(emissions, path):
        return (
            priors[path[0]]
            + emissions[range(len(emissions)), path].sum()
            - 2.5 * sum(a != b for a, b in pairwise(path))
        )

    for start, stop in pairwise(np.unique([0, *np.cumsum(lengths)])):
        best_score = max(
            score_path(scores[start:stop], path)
            for path in product(range(3), repeat=stop - start)
        )
        assert score_path(scores[start:stop], labels[start:stop]) == best_score


def reference_ngrams(word):
    return [
        f" {word} "[start : start + size]
        for size in range(1, 5)
        for start in range(len(word) + 3 - size)
    ]


def test_predictions_match_naive_bayes_with_exhaustive_path_search(spark, model):
    words = {
        language: " ".join(text(language, seed, 80) for seed in range(10)).split()
        for language in SYLLABLES
    }
    ngram_counts = [
        Counter(ngram for word in words[language] for ngram in reference_ngrams(word))
        for language in SYLLABLES
    ]

    def score_word(word):
        frequencies = np.array(
            [
                [counts[ngram] / counts.total() for counts in ngram_counts]
                for ngram in reference_ngrams(word)
            ]
        )
        smoothed = (1 - SMOOTHING) * frequencies + SMOOTHING * (
            frequencies.mean(1, keepdims=True) + SMOOTHING / N_BUCKETS
        )
        in_script = [
            word.startswith(tuple(string.ascii_lowercase)) == (name < "cc")
            for name in SYLLABLES
        ]
        log_likelihoods = np.log(smoothed).sum(0) / 4
        return np.where(
            in_script,
            np.maximum(log_likelihoods - log_likelihoods[in_script].max(), -6),
            -math.inf,
        )

    def get_dominant_languages(sample):
        emissions = list(map(score_word, sample))

        def score_path(path):
            return sum(row[label] for row, label in zip(emissions, path)) - 4.3 * sum(
                a != b for a, b in pairwise(path)
            )

        path_scores = {
            path: score_path(path) for path in product(range(4), repeat=len(sample))
        }
        best_paths = [
            path
            for path in path_scores
            if path_scores[path] > max(path_scores.values()) - 1e-9
        ]
        return {
            list(SYLLABLES)[np.bincount(path, list(map(len, sample))).argmax()]
            for path in best_paths
        }

    rng = random.Random(0)
    samples = [
        [rng.choice(words[rng.choice(list(SYLLABLES))]) for _ in range(4)]
        for _ in range(40)
    ]
    texts = [" ".join(sample) for sample in samples]
    actual_scores = model.word_scores(model.alphabet.words(pa.array(texts)), 6.0)
    assert actual_scores == pytest.approx(
        np.array([score_word(word) for sample in samples for word in sample]), abs=1e-3
    )
    predictions = sorted(
        predict_languages(
            make_corpus(spark, list(enumerate(texts))), model, switch_penalty=4.3
        ).collect()
    )
    assert all(
        row.lang_pred in get_dominant_languages(sample)
        for row, sample in zip(predictions, samples, strict=True)
    )


def test_supports_large_number_of_languages(spark):
    rng = random.Random(1)
    rows = [
        (f"{n:05d}", "".join(rng.choices(string.ascii_lowercase, k=7)))
        for n in range(10_001)
    ]
    large_model = fit_language_model(
        table(spark, rows, lang=pa.string(), text=pa.string()).repartition(4)
    )
    sample_rows = [(int(language), word) for language, word in rows[::500]]
    predictions = predict_languages(
        make_corpus(spark, sample_rows, 1), large_model
    ).collect()
    assert len(large_model.languages) == len(rows)
    assert sorted((row.doc_id, int(row.lang_pred)) for row in predictions) == [
        (n, n) for n, _ in sample_rows
    ]


def test_predicts_language_of_held_out_texts(spark, model):
    expected = [language for language in SYLLABLES for _ in range(25)]
    rows = [
        (n, text(language, 100 + n, 40_000 if n == 0 else 6).upper())
        for n, language in enumerate(expected)
    ]
    predictions = sorted(predict_languages(make_corpus(spark, rows), model).collect())
    assert model.languages == list(SYLLABLES)
    assert [row.lang_pred for row in predictions] == expected
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_splits_mixed_language_text_into_spans_but_ignores_loanwords(spark, model):
    aa_text = "thing shouting " * 10
    bb_text = "rrollación ezlla " * 4
    cc_text = "стый"
    rows = [
        (1, f"🙂 {aa_text}{bb_text}{cc_text}!"),
        (2, f"{aa_text}rrollación {aa_text}"),
        (3, "стый oush"),
    ]
    mixed_row, loanword_row, tied_row = sorted(
        predict_languages(make_corpus(spark, rows), model).collect()
    )
    assert [
        (rows[0][1][start:end], language) for start, end, language in mixed_row.spans
    ] == [
        (aa_text.strip(), "aa"),
        (bb_text.strip(), "bb"),
        (cc_text, "cc"),
    ]
    assert (mixed_row.lang_pred, mixed_row.score) == ("aa", pytest.approx(130 / 194))
    assert [span.lang for span in loanword_row.spans] == ["aa"]
    assert (tied_row.lang_pred, len(tied_row.spans)) == ("aa", 2)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts_without_letters = (None, "", EDGE_CASE_ROWS[2][1], "12 + 3 ́ Ⅳ 🙂")
    rows = [*EDGE_CASE_ROWS, (1, texts_without_letters[-1]), (2, "漢字")]
    predictions = predict_languages(make_corpus(spark, rows, 8), model).collect()
    assert all(
        0 <= row.score <= 1 and (row.lang_pred == "und") == (row.score == 0)
        for row in predictions
    )
    assert sort_rows(
        (row.doc_id, row.lang_pred in SYLLABLES) for row in predictions
    ) == sort_rows((doc_id, text not in texts_without_letters) for doc_id, text in rows)


def test_handles_empty_corpus_or_training_set(spark, model):
    assert predict_languages(make_corpus(spark, []), model).collect() == []
    untrained_model = fit_language_model(
        table(spark, [], lang=pa.string(), text=pa.string())
    )
    assert predict_languages(make_corpus(spark, [(1, "words")]), untrained_model).drop(
        "spans"
    ).collect() == [(1, "und", 0.0)]
