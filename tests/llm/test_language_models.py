import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    random_words,
    tokenize_words,
)
from touchline.llm import context_counts, context_mixing
from touchline.llm.context_counts import COUNT_PRIOR
from touchline.llm.context_mixing import (
    BLOCK_BYTES,
    HISTORY_BYTES,
    CALIBRATION_PRIOR,
    MAX_LOG_ODDS,
    LOG_ODDS_SCALE,
    TextBlocks,
    MixingParams,
    fit_and_score,
    fit_mixing_model,
    score_with_mixing_model,
)
from touchline.llm.unigram import unigram_scores

SYLLABLES = ("ba", "ko", "ten")
TRAINING_TEXTS = [" ".join(random_words(seed, 150, SYLLABLES)) for seed in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_mixing_model(make_corpus(spark, list(enumerate(TRAINING_TEXTS))))


def reference_bit_contexts(text, params):
    """Yield (gate, bits) for each byte, pairing each bit with every predictor's exact context."""
    data = (
        b"\n" * HISTORY_BYTES
        + " ".join(tokenize_words(text, lower=True)).encode()
        + b"\n"
    )
    for offset in range(HISTORY_BYTES, len(data)):
        history, bit_string = (
            data[offset - HISTORY_BYTES : offset],
            f"{data[offset]:08b}",
        )
        gate = len(history.replace(b"\n", b" ").rsplit(b" ", 1)[-1])
        contexts = list(
            enumerate(history[-length:] for length in (*params.orders, gate + 1))
        )
        yield gate, [
            (bit_string[n] == "1", [(*context, bit_string[:n]) for context in contexts])
            for n in range(8)
        ]


def reference_counts(training_texts, params):
    byte_contexts = (
        bits
        for text in training_texts
        for _, bits in reference_bit_contexts(text, params)
    )
    return Counter(
        (context, bit)
        for bits in byte_contexts
        for bit, contexts in bits
        for context in contexts
    )


def reference_mixer_inputs(counts, bit, contexts, n_held_out=0):
    odds = [
        (counts[ctx, bit] - n_held_out + COUNT_PRIOR)
        / (counts[ctx, not bit] + COUNT_PRIOR)
        for ctx in contexts
    ]
    return np.rint(LOG_ODDS_SCALE * np.log(odds)).clip(-127, 127)


def reference_code_length(model, training_texts, text):
    counts = reference_counts(training_texts, model.params)
    weights = model.weights.astype(float)
    gradient = np.zeros(model.weights.shape)
    total_bits = 0.0
    for n_bytes, (gate, bits) in enumerate(
        reference_bit_contexts(text, model.params), 1
    ):
        for bit, contexts in bits:
            inputs = reference_mixer_inputs(counts, bit, contexts)
            log_odds = int(
                np.rint(weights[:, gate] @ inputs).clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)
            )
            total_bits += float(model.bit_costs[gate, log_odds + MAX_LOG_ODDS])
            gradient[:, gate] += (
                inputs / LOG_ODDS_SCALE / (1 + math.exp(log_odds / LOG_ODDS_SCALE))
            )
        if n_bytes % BLOCK_BYTES == 0:
            weights = weights + model.params.learning_rate * gradient
            gradient = 0 * gradient
    return total_bits


def test_code_lengths_match_bitwise_reference(model):
    text = " ".join(random_words("unseen", 100, SYLLABLES)).title()
    expected = reference_code_length(model, TRAINING_TEXTS, text)
    assert model.bits(TextBlocks.of(pa.array([text])))[0] == pytest.approx(
        expected, rel=1e-3
    )


@pytest.mark.parametrize("table_bits", [6, 18], ids=["many_shards", "many_lots"])
def test_contexts_never_share_counts(spark, monkeypatch, table_bits):
    monkeypatch.setattr(context_mixing, "BUNDLE_BYTES", 4096)
    monkeypatch.setattr(context_counts, "LOT_PAIRS", 2000)
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, " ".join(random_words(seed, 100))) for seed in range(20)),
    ]
    fitted = fit_mixing_model(
        make_corpus(spark, rows), MixingParams(table_bits=table_bits)
    )
    text = " ".join(
        [
            *random_words("unseen", 60),
            "the very same row",
            *random_words(0, 20, ("qu", "zy", "wh")),
        ]
    )
    actual = (
        score_with_mixing_model(make_corpus(spark, [*rows, (-1, text)]), fitted)
        .filter("doc_id = -1")
        .first()
    )
    expected = reference_code_length(
        fitted, [training_text for _, training_text in rows], text
    )
    assert actual.bits_per_byte * actual.n_bytes == pytest.approx(expected, rel=1e-3)


def test_mixer_weights_and_calibration_match_reference_fit_on_all_bits(
    spark, monkeypatch
):
    monkeypatch.setattr(context_mixing, "BUNDLE_BYTES", 4096)
    rows = [
        (seed, " ".join(random_words(seed, 300))) for seed in (1, 2, 2, 3)
    ] + EDGE_CASE_ROWS[:5]
    params = MixingParams()
    counts = reference_counts([text for _, text in rows], params)
    samples = [
        (gate, bit)
        for _, text in rows
        for gate, bits in reference_bit_contexts(text, params)
        for bit in bits
    ]
    gates = np.array([gate for gate, _ in samples])
    inputs = np.array([reference_mixer_inputs(counts, *bit, 1) for _, bit in samples])
    fitted = fit_mixing_model(make_corpus(spark, rows), replace(params, table_bits=6))
    for gate, costs in enumerate(fitted.bit_costs):
        features = inputs[gates == gate] / LOG_ODDS_SCALE
        weights = np.full(3, 1 / 3)
        for _ in range(context_mixing.NEWTON_STEPS):
            error = 1 / (1 + np.exp(features @ weights))
            step = np.linalg.solve(
                features.T * error * (1 - error) @ features + np.eye(3),
                features.T @ error,
            )
            weights += step / max(1, abs(step).sum())
        assert fitted.weights[:, gate] == pytest.approx(weights, abs=0.03)
        bins = (
            np.rint(inputs[gates == gate] @ fitted.weights[:, gate])
            .clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)
            .astype(int)
            + MAX_LOG_ODDS
        )
        prior = CALIBRATION_PRIOR / (
            1 + np.exp(-np.arange(-MAX_LOG_ODDS, MAX_LOG_ODDS + 1) / LOG_ODDS_SCALE)
        )
        smoothed_counts = np.bincount(bins, minlength=len(prior)) + prior
        assert costs == pytest.approx(
            np.log2(1 + smoothed_counts[::-1] / smoothed_counts), abs=1e-4
        )


def test_fit_and_score_matches_separate_steps_regardless_of_data_layout(spark, model):
    rows = [*EDGE_CASE_ROWS, *enumerate(TRAINING_TEXTS)]
    is_training = col("doc_id").between(0, len(TRAINING_TEXTS))
    actual = fit_and_score(
        make_corpus(spark, rows[::-1], 1), is_training, MixingParams(table_bits=10)
    )
    assert sort_rows(actual.collect()) == sort_rows(
        score_with_mixing_model(make_corpus(spark, rows), model).collect()
    )


@pytest.mark.parametrize("start", ["", "ten ba", "never seen before " * 20])
def test_next_byte_probabilities_sum_to_one(model, start):
    prefix = TextBlocks.of(pa.array([start]))
    continuations = TextBlocks.of(pa.array([start] * 256))
    continuations.rows[
        continuations.bounds[1:] - 1, HISTORY_BYTES + prefix.filled[-1] - 1
    ] = np.arange(256)
    prefix.filled[-1] -= 1
    assert np.exp2(
        model.bits(prefix) - model.bits(continuations)
    ).sum() == pytest.approx(1, abs=1e-3)


def test_held_out_code_length_is_near_entropy_and_mixer_adapts_to_shuffled_text(model):
    held_out = " ".join(random_words("held out", 2000, SYLLABLES))
    blocks = TextBlocks.of(
        pa.array([held_out, "".join(random.Random(0).sample(held_out, len(held_out)))])
    )
    entropy = 2000 * 3 * math.log2(3)
    frozen_model = replace(model, params=replace(model.params, learning_rate=0.0))
    assert entropy * 0.95 < model.bits(blocks)[0] < entropy * 1.15
    assert 2 * entropy < model.bits(blocks)[1] < 0.95 * frozen_model.bits(blocks)[1]


def test_score_is_independent_of_other_documents(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(random_words(1, 30_000))),
        *enumerate(TRAINING_TEXTS[:70], 2),
    ]
    blocks = {text: TextBlocks.of(pa.array([text], pa.string())) for _, text in rows}
    actual = sort_rows(
        score_with_mixing_model(make_corpus(spark, rows, 1), model)
        .select("doc_id", "n_bytes", "score")
        .collect()
    )
    assert actual == sort_rows(
        (
            doc_id,
            int(blocks[text].n_bytes[0]),
            pytest.approx(-model.bits(blocks[text])[0] * math.log10(2), rel=1e-5),
        )
        for doc_id, text in rows
    )


@pytest.mark.parametrize("max_frequent_words", [2**20, 300])
def test_unigram_scores_match_reference(spark, max_frequent_words):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (seed, " ".join(random_words(seed, 20 * seed)).title())
            for seed in range(30)
        ),
    ]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id > 9
    ]
    counts = Counter(
        token
        for text in training_texts
        for token in [*tokenize_words(text, lower=True), None]
    )

    def reference_score(text):
        token_counts = [
            counts[token] for token in [*tokenize_words(text, lower=True), None]
        ]
        score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            pytest.approx(score, rel=1e-12),
        )

    scores = unigram_scores(
        make_corpus(spark, rows),
        col("doc_id") > 9,
        max_frequent_words=max_frequent_words,
    )
    actual = sorted(
        scores.drop("text_key").collect(), key=lambda row: (str(row[:3]), row[4])
    )
    expected = [(doc_id, *reference_score(text)) for doc_id, text in rows]
    assert actual == sorted(expected, key=lambda row: (str(row[:3]), row[4].expected))


def test_empty_input(spark):
    empty_docs = make_corpus(spark, [])
    docs = make_corpus(spark, [(1, "two words")])
    untrained = fit_mixing_model(empty_docs, MixingParams(table_bits=8))
    assert (
        score_with_mixing_model(empty_docs, untrained).collect()
        == unigram_scores(empty_docs, lit(True)).collect()
        == []
    )
    assert score_with_mixing_model(
        docs, untrained
    ).first().bits_per_byte == pytest.approx(8)
    assert unigram_scores(docs, lit(False)).first().base_score == pytest.approx(0)
