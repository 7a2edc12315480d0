"""Language identification for texts that may mix languages.

A word's script narrows the candidates to the languages that use it. Those are scored by naive Bayes
over the word's character n-grams. Viterbi decoding then finds the best language for every word,
with a penalty for each language switch, and runs of equal labels become spans.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, make_valid_utf8, struct, when

from touchline.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    lengths_to_offsets,
    to_values_and_offsets,
    to_list_array,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from touchline.llm.corpus import select_keyed_texts
from touchline.llm.words import BATCH_BYTES, split_batches_by_bytes
from touchline.llm.workers import map_batches

UNDETERMINED = "und"
# Number of n-gram hash buckets per language. The model stores only the non-empty ones.
N_BUCKETS = 2**17
LANGUAGES_PER_BLOCK = 16
# Maximum number of languages a task buffers counts for before flushing them.
COUNTED_LANGUAGES = 64
MAX_NGRAM_LENGTH = 4
MIN_SCRIPT_SHARE = 0.01
# Weight for interpolating each language's n-gram distribution with the mean over all languages.
SMOOTHING = 0.01

# Unicode blocks of the recognised scripts. All other letters fall into one catch-all script.
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
# Script 0 is reserved for word separators.
_N_SCRIPTS = len(SCRIPT_RANGES) + 2
# Layout of a language's count vector: n-grams per bucket, letters per script, then the number of texts.
_N_CELLS = N_BUCKETS + _N_SCRIPTS + 1
_PREDICTION_SCHEMA = "doc_id bigint, lang_pred string, score double, spans array<struct<start:bigint,end:bigint,lang:string>>"


@dataclass(frozen=True)
class ScriptWords:
    """The words of a batch: runs of letters and marks in a single script. Positions are in code points."""

    spellings: pa.DictionaryArray
    script: np.ndarray
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray


class ScriptTable:
    """Lookup table of each code point's script and whether it is a letter."""

    def __init__(self) -> None:
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._letter, is_mark = np.zeros((2, len(all_chars)), bool)
        for flags, category in ((self._letter, r"\p{L}+"), (is_mark, r"\p{M}+")):
            for run in regex.finditer(category, all_chars):
                flags[run.start() : run.end()] = True
        self._script = np.full(len(all_chars), _N_SCRIPTS - 1, np.uint8)
        for script, blocks in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in blocks:
                self._script[first : last + 1] = script
        self._script[~(self._letter | is_mark)] = 0

    def words(self, texts: pa.Array) -> ScriptWords:
        """Split the texts into lowercase words, dropping runs of marks that contain no letter."""
        code_points = np.frombuffer(
            "".join(pc.utf8_lower(texts).to_pylist()).encode("utf-32-le"), "<u4"
        )
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        script = self._script[code_points]
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = script[1:] != script[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = np.diff(lengths_to_offsets(self._letter[code_points])[boundaries]) > 0
        start = boundaries[:-1][is_word]
        length = np.diff(boundaries)[is_word]
        encoded_words = to_binary_array(
            code_points[np.repeat(is_word, np.diff(boundaries))],
            lengths_to_offsets(length),
        ).dictionary_encode()
        text_idx = segment_ids(np.diff(np.searchsorted(start, text_offsets)))
        return ScriptWords(
            encoded_words,
            script[start],
            text_idx,
            start - text_offsets[text_idx],
            length,
        )


@dataclass(frozen=True)
class LanguageBlock:
    """Weights for a block of languages. ``gains`` has a zero row, then one row for each of the ``buckets`` they use.

    A gain is an n-gram's log-likelihood ratio between a language and one in which it was never observed.
    """

    buckets: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(
        cls,
        lang_idx: np.ndarray,
        bucket: np.ndarray,
        gain: np.ndarray,
        n_languages: int,
    ) -> LanguageBlock:
        buckets, row_idx = np.unique(bucket, return_inverse=True)
        gains = np.zeros((len(buckets) + 1, n_languages), np.float32)
        gains[row_idx + 1, lang_idx] = gain
        return cls(buckets, gains)

    def word_gains(self, offsets: np.ndarray, ngrams: list[np.ndarray]) -> np.ndarray:
        bucket_to_row = np.zeros(N_BUCKETS, np.int64)
        bucket_to_row[self.buckets] = np.arange(1, len(self.gains))
        return np.add.reduceat(
            sum(self.gains.take(bucket_to_row.take(buckets), 0) for buckets in ngrams),
            offsets[:-1],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language ID model. ``panels`` and the last axis of each array follow the order of ``languages``."""

    alphabet: ScriptTable
    languages: list[str]
    log_priors: np.ndarray
    panels: list[LanguageBlock]
    candidates_by_script: np.ndarray

    def word_scores(self, words: ScriptWords, max_evidence: float) -> np.ndarray:
        """Return the log-likelihood per word and language, relative to the word's best candidate."""
        offsets, ngrams = _hash_ngrams(words.spellings.dictionary)
        # Each character appears in n-grams of every length, so scale down to avoid overcounting the evidence.
        vocab_scores = (
            np.hstack([block.word_gains(offsets, ngrams) for block in self.panels])
            / MAX_NGRAM_LENGTH
        )
        script = np.zeros(len(vocab_scores), np.uint8)
        script[words.spellings.indices.to_numpy()] = words.script
        candidates = self.candidates_by_script[script]
        vocab_scores -= vocab_scores.max(
            1, keepdims=True, where=candidates, initial=-np.inf
        )
        scores = np.where(candidates, np.maximum(vocab_scores, -max_evidence), -np.inf)
        return scores.take(words.spellings.indices.to_numpy(), 0)


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Pad each word on both sides, and return the word offsets and, per n-gram length, the bucket at each position.

    Bucket 0 marks positions where the n-gram would run past the end of the padded word.
    """
    code_points, offsets = to_values_and_offsets(words, "<u4")
    widths = np.diff(offsets) + 2
    offsets = lengths_to_offsets(widths)
    padded = np.zeros(offsets[-1] + MAX_NGRAM_LENGTH, np.uint64)
    padded[concat_ranges(offsets[:-1] + 1, widths - 2)] = code_points
    remaining = -concat_ranges(-widths, widths)
    hashes = np.uint64(1)
    ngrams = []
    for size in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (hashes + padded[size - 1 : size - 1 + offsets[-1]]) * GOLDEN_RATIO
        ngrams.append(
            (((hashes >> 32) * (N_BUCKETS - 1) >> 32).view(np.int64) + 1)
            * (remaining >= size)
        )
    return offsets, ngrams


def fit_language_model(train_docs: DataFrame) -> LanguageModel:
    """Fit a model on the full text of every row with a non-null ``text`` and ``lang``.

    Any number of languages is supported. Each adds at most 0.5 MB to the model, regardless of its amount of text.
    Duplicate rows are all counted, and other columns are ignored. Empty input gives a model that only predicts ``und``.
    """
    examples = train_docs.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    ).dropna()
    script_table = ScriptTable()
    partial_counts = map_batches(
        examples,
        lambda batches: _count_features(script_table, batches),
        "lang string, cell int, count bigint",
    )
    counts = partial_counts.groupBy("cell", "lang").agg(F.sum("count").alias("count"))
    by_language = (
        counts.groupBy("lang")
        .agg(collect_list(struct("cell", "count")).alias("cells"))
        .toArrow()
    )
    if not len(by_language):
        by_language = pa.table(
            {"lang": [UNDETERMINED], "cells": [[{"cell": _N_CELLS - 1, "count": 1}]]}
        )
    by_language = by_language.sort_by("lang")
    return _build_model(
        script_table,
        by_language["lang"].to_pylist(),
        by_language["cells"].combine_chunks(),
    )


def _count_features(
    script_table: ScriptTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts_by_language:
            language, counts = counts_by_language.popitem()
            cells = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(cells)),
                    "cell": cells,
                    "count": counts[cells],
                }
            )

    for batch in split_batches_by_bytes(batches, max_bytes=2 * BATCH_BYTES):
        batch = batch.sort_by("lang")
        for start, stop in pairwise(
            run_offsets(batch["lang"].dictionary_encode().indices.to_numpy()).tolist()
        ):
            if (language := batch["lang"][start].as_py()) not in counts_by_language:
                if len(counts_by_language) == COUNTED_LANGUAGES:
                    yield from flush_counts()
                counts_by_language[language] = np.zeros(_N_CELLS, np.int64)
            counts, words = counts_by_language[language], script_table.words(
                batch["text"][start:stop]
            )
            offsets, ngrams = _hash_ngrams(words.spellings.dictionary)
            frequencies = np.repeat(
                np.bincount(words.spellings.indices.to_numpy()), np.diff(offsets)
            )
            for buckets in ngrams:
                np.add.at(counts, buckets, frequencies)
            np.add.at(counts[N_BUCKETS:], words.script, words.length)
            counts[-1] += stop - start
    yield from flush_counts()


def _build_model(
    script_table: ScriptTable, languages: list[str], cells: pa.ListArray
) -> LanguageModel:
    lang_idx, (cell, count) = segment_ids(cells.value_lengths().to_numpy()), map(
        np.asarray, cells.flatten().flatten()
    )
    totals = np.zeros((_N_SCRIPTS + 1, len(languages)))
    is_total = cell >= N_BUCKETS
    totals[cell[is_total] - N_BUCKETS, lang_idx[is_total]] = count[is_total]
    letter_counts = totals[:-1]
    text_counts = totals[-1]
    uses_script = letter_counts > MIN_SCRIPT_SHARE * letter_counts.sum(0)

    lang_idx, bucket, count = (
        values[(cell > 0) & ~is_total] for values in (lang_idx, cell, count)
    )
    prob = count / np.bincount(lang_idx, count)[lang_idx]
    background = (
        np.bincount(bucket, prob)[bucket] / len(languages) + SMOOTHING / N_BUCKETS
    )
    gain = np.log1p((1 - SMOOTHING) * prob / (SMOOTHING * background))
    blocks = []
    for start, stop in pairwise(
        [*range(0, len(languages), LANGUAGES_PER_BLOCK), len(languages)]
    ):
        block_slice = slice(*np.searchsorted(lang_idx, [start, stop]))
        blocks.append(
            LanguageBlock.of(
                lang_idx[block_slice] - start,
                bucket[block_slice],
                gain[block_slice],
                stop - start,
            )
        )
    candidates = uses_script | ~uses_script.any(1, keepdims=True)
    return LanguageModel(
        script_table,
        languages,
        np.log(text_counts / text_counts.sum()),
        blocks,
        candidates,
    )


def predict_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 10.0,
    max_evidence: float = 6.0,
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and language ``spans`` for each row's full text, without a shuffle.

    A span has a ``lang`` and code point offsets ``start`` and ``end`` (exclusive). ``lang_pred`` is the
    language with the most letters, with ties broken by name. ``score`` is its fraction of the letters times
    its posterior probability given those letters. A language switch costs ``switch_penalty`` nats, and each word
    contributes at most ``max_evidence``, so a single name or loanword does not start a new span.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the training set was empty.
    If no language uses a script, all languages remain candidates. Rows are labelled independently, so null and
    duplicate ids pass through. Each text is loaded in full by one Python worker, with a score per word and
    language. Other columns are ignored, and empty input returns no rows.
    """
    lang_names = pa.array([*model.languages, UNDETERMINED])
    # Limit the batch size, since a batch holds one score per word and language.
    batch_bytes = min(2 * BATCH_BYTES, 16 * BATCH_BYTES // len(model.languages) + 1)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, max_bytes=batch_bytes):
            words = model.alphabet.words(batch["text"])
            scores = model.word_scores(words, max_evidence)
            labels = viterbi(
                scores,
                np.bincount(words.text, minlength=len(batch)),
                model.log_priors,
                switch_penalty,
            )
            dominant, confidence = _get_dominant_language(
                words, scores, labels, model.log_priors, len(batch)
            )
            runs = run_offsets(words.text, labels)
            first, last = runs[:-1], runs[1:] - 1
            fields = (
                words.start[first],
                words.start[last] + words.length[last],
                lang_names.take(labels[first]),
            )
            spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
            spans = to_list_array(
                spans, np.searchsorted(words.text[first], np.arange(len(batch) + 1))
            )
            columns = [batch["doc_id"], lang_names.take(dominant), confidence, spans]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score", "spans"])

    texts = select_keyed_texts(docs).select(
        "doc_id", make_valid_utf8("text").alias("text")
    )
    score = when(col("lang_pred") != UNDETERMINED, col("score")).otherwise(0.0)
    return map_batches(texts, predict_batches, _PREDICTION_SCHEMA).withColumn(
        "score", score
    )


def viterbi(
    scores: np.ndarray,
    lengths: np.ndarray,
    log_priors: np.ndarray,
    switch_penalty: float,
) -> np.ndarray:
    """Return the labels that maximise total score minus switch penalties, for concatenated sequences of ``lengths``.

    All sequences are decoded in lockstep, sorted longest first, so the active ones always form a prefix.
    """
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    timestep = concat_ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(timestep))
    packed_idx = step_offsets[timestep] + np.repeat(length_rank, lengths)
    step_ranges = list(zip(step_offsets.tolist(), step_offsets[1:].tolist()))

    # Forward pass: each entry becomes the score of the best path ending there, relative to the best at that step.
    path_scores = np.empty_like(scores)
    path_scores[packed_idx] = scores
    incoming = np.tile(log_priors.astype(scores.dtype), (len(lengths), 1))
    for start, stop in step_ranges:
        current = path_scores[start:stop]
        current += incoming[: stop - start]
        current -= current.max(1, keepdims=True)
        incoming = np.maximum(current, -switch_penalty)

    # Backtrack: a path keeps its language unless switching from the step's best language scored higher.
    labels = path_scores.argmax(1)
    keeps_label = path_scores >= -switch_penalty
    next_labels = np.empty(0, np.int64)
    for start, stop in reversed(step_ranges):
        active_rows = np.arange(start, start + len(next_labels))
        np.copyto(
            labels[start : start + len(next_labels)],
            next_labels,
            where=keeps_label[active_rows, next_labels],
        )
        next_labels = labels[start:stop]
    return labels[packed_idx]


def _get_dominant_language(
    words: ScriptWords,
    scores: np.ndarray,
    labels: np.ndarray,
    log_priors: np.ndarray,
    n_texts: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's dominant language index (``n_languages`` if it has no words) and the confidence score."""
    n_languages = len(log_priors)
    text_idx = np.arange(n_texts)
    letter_counts = np.bincount(
        words.text * n_languages + labels, words.length, n_texts * n_languages
    ).reshape(n_texts, -1)
    dominant = letter_counts.argmax(1)
    is_dominant = labels == dominant[words.text]
    logits = (
        np.stack(
            [
                np.bincount(words.text[is_dominant], column, n_texts)
                for column in scores[is_dominant].T
            ],
            1,
        )
        + log_priors
    )
    odds = np.exp(logits - logits.max(1, keepdims=True))
    letter_fraction = letter_counts[text_idx, dominant] / np.maximum(
        letter_counts.sum(1), 1
    )
    return np.where(
        letter_counts.any(1), dominant, n_languages
    ), letter_fraction * odds[text_idx, dominant] / odds.sum(1)
