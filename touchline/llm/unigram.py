"""A word-unigram model with exact counts and additive smoothing, used as a baseline for other models.

Texts are split on ASCII whitespace, with A to Z lower-cased, and one end token is appended.
The vocabulary grows with the corpus, so it stays in a DataFrame. Only frequent words are broadcast.
The rest are looked up with a join, where none of them is frequent enough to be a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    least,
    length,
    lit,
    log10,
    rint,
    size,
    xxhash64,
    zeroifnull,
)

from touchline.llm.arrays import to_list_array, segment_ids
from touchline.llm.corpus import ROW_KEY, join_by_row_key, select_keyed_texts
from touchline.llm.words import Words, split_batches_by_bytes
from touchline.llm.workers import map_batches
from touchline.session import save_step, scratch_steps

# A short word is frequent if it makes up at least 1 / MAX_FREQUENT_WORDS of all tokens, which caps their number.
MAX_FREQUENT_WORDS = 2**21
MAX_FREQUENT_BYTES = 24
BATCH_BYTES = 4 * 2**20
_END_TOKEN = b""
_SCORE_SCHEMA = "doc_id bigint, text_key bigint, n_tokens bigint, n_known bigint, log_counts double, rare array<binary>"


def unigram_scores(
    docs: DataFrame,
    is_training: Column,
    smoothing: float = 0.1,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Score every row using token counts from the rows where ``is_training`` is true.

    Returns the row key, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (N) and
    ``base_score``, the sum over the row's tokens of log10((count + smoothing) / (N + smoothing * (V + 1))),
    where V is the number of distinct training tokens.

    A null text has only the end token. Duplicate rows count each time, and each row gets its own score
    regardless of its id. Without training rows every score is 0. Each text, however long, is loaded in full
    by one Python worker. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_keyed_texts(docs, is_training.eqNullSafe(True).alias("training"))
    with scratch_steps(docs.sparkSession) as materialise:
        grouped_counts = map_batches(
            texts, _count_words, "word binary, uses bigint, count bigint"
        ).groupBy("word")
        vocabulary = materialise(
            grouped_counts.agg(
                F.sum("uses").alias("uses"), F.sum("count").alias("count")
            )
        )
        totals = vocabulary.agg(
            F.sum("uses"), F.sum("count"), count_if(col("count") > 0)
        ).first()
        total_tokens, train_tokens, vocab_size = (total or 0 for total in totals)
        is_frequent = (col("uses") >= total_tokens / max_frequent_words) & (
            length("word") <= MAX_FREQUENT_BYTES
        )
        frequent_words = (
            vocabulary.filter(is_frequent | (col("word") == _END_TOKEN))
            .select("word", "count")
            .toArrow()
        )
        partial_scores = materialise(
            _score_frequent_words(texts, frequent_words, smoothing)
        )

        count = zeroifnull("count")
        rare_words = partial_scores.select(*ROW_KEY, explode("rare").alias("word"))
        rare_counts = _join_word_counts(
            rare_words, vocabulary.filter(~is_frequent & (col("count") > 0))
        )
        # Use means rather than sums so that duplicate rows do not affect the result.
        rare_means = rare_counts.groupBy(*ROW_KEY).agg(
            avg((count > 0).cast("int")).alias("rare_known"),
            avg(log10(count + smoothing)).alias("rare_logs"),
        )
        log_counts = col("log_counts") + zeroifnull("rare_logs") * col("rare")
        log_total = math.log10(train_tokens + smoothing * (vocab_size + 1))
        return save_step(
            join_by_row_key(
                partial_scores.withColumn("rare", size("rare")), rare_means
            ).select(
                *ROW_KEY,
                "n_tokens",
                (
                    col("n_known")
                    + rint(zeroifnull("rare_known") * col("rare")).cast("bigint")
                ).alias("n_known"),
                lit(train_tokens).cast("bigint").alias("train_tokens"),
                least(log_counts - col("n_tokens") * log_total, lit(0.0)).alias(
                    "base_score"
                ),
            )
        )


def _join_word_counts(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Left-join the ``count`` of each ``word`` onto ``words``; it is null for out-of-vocabulary words.

    Spark sorts a single numeric key much faster than a binary one, so a hash is the only join key. The
    words themselves are compared with a range predicate, which Spark does not turn into a second key.
    """
    word, vocab_word = col("word"), col("known")
    join_condition = (xxhash64(word) == xxhash64(vocab_word)) & word.between(
        vocab_word, vocab_word
    )
    return words.join(
        vocabulary.select(word.alias("known"), "count"), join_condition, "left"
    ).drop("known")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each token's occurrences per batch, over all rows (``uses``) and training rows (``count``)."""
    for batch in split_batches_by_bytes(batches, max_bytes=BATCH_BYTES):
        words = Words.of(batch["text"], lower=True)
        is_training = np.asarray(batch["training"])
        encoded = words.values.dictionary_encode()
        word_idx = encoded.indices.to_numpy()
        train_counts = np.bincount(
            word_idx[np.repeat(is_training, words.counts)],
            minlength=len(encoded.dictionary),
        )
        yield pa.record_batch(
            {
                "word": encoded.dictionary,
                "uses": np.bincount(word_idx),
                "count": train_counts,
            }
        )
        yield pa.record_batch(
            {
                "word": [_END_TOKEN],
                "uses": [len(batch)],
                "count": [int(is_training.sum())],
            }
        )


def _score_frequent_words(
    texts: DataFrame, frequent_words: pa.Table, smoothing: float
) -> DataFrame:
    """Return each row's partial sums over its frequent words and end token, and the list of its ``rare`` words."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(frequent_words)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_words = broadcast_vocab.value["word"].combine_chunks()
        counts = broadcast_vocab.value["count"].to_numpy()
        # Append a sentinel entry for all rare words, which contributes nothing to the sums.
        is_known = np.append(counts > 0, False)
        log_counts = np.append(np.log10(counts + smoothing), 0)
        end_idx = vocab_words.index(_END_TOKEN).as_py()
        for batch in split_batches_by_bytes(batches, max_bytes=BATCH_BYTES):
            words = Words.of(batch["text"], lower=True)
            vocab_idx = (
                pc.index_in(words.values, vocab_words).fill_null(len(counts)).to_numpy()
            )
            text_idx = segment_ids(words.counts)
            rare_positions = np.flatnonzero(vocab_idx == len(counts))
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ROW_KEY},
                    "n_tokens": words.counts + 1,
                    "n_known": np.bincount(
                        text_idx[is_known[vocab_idx]], minlength=len(batch)
                    )
                    + is_known[end_idx],
                    "log_counts": np.bincount(
                        text_idx, log_counts[vocab_idx], len(batch)
                    )
                    + log_counts[end_idx],
                    "rare": to_list_array(
                        words.values.take(rare_positions),
                        np.searchsorted(rare_positions, words.bounds),
                    ),
                }
            )

    return map_batches(texts, score_batches, _SCORE_SCHEMA)
