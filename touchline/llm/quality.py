"""Quality filtering using simple text metrics and a likelihood ratio between trusted and raw text.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted to the trusted
documents and another to the whole corpus; an n-gram's weight is the log-ratio of the two. Based on
Xie et al., "Data Selection for Language Models via Importance Resampling" (2023), but with fixed
thresholds instead of sampling. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    arrays_zip,
    avg,
    btrim,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    length,
    lit,
    log,
    octet_length,
    pmod,
    rint,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from touchline.llm.corpus import (
    ROW_KEY,
    ASCII_WHITESPACE,
    select_keyed_texts,
    replace_all,
    split_words,
    anti_join_by_row_key,
)
from touchline.operators.skew import broadcast_if_small
from touchline.session import default_settings, save_step

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
# The weights are sent to every task, at four bytes per bucket.
MAX_BUCKETS = 2**22
# Weights are summed as fixed-point integers (millionths), so results do not depend on summation order.
_WEIGHT_SCALE = 1_000_000
# Enough bits for any array index.
_START_BITS = 31
# The two-level aggregation hash map only helps at low cardinality; here most n-grams would probe both levels.
_HIGH_CARDINALITY_AGG_CONF = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false"
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document is kept if it passes the base rules and both likelihood ratio checks.

    Base rules: at least ``min_words`` words, of which at most ``max_repeat_percent`` are in repeated
    three-word windows. The mean log-ratio of its n-grams must reach ``min_log_ratio``, which rejects
    text that is low quality overall. Words that are ``foreign_ratio`` times rarer in trusted text must not
    exceed both a count of one and ``max_foreign_share``, which rejects fluent text mixed with abuse or spam.

    ``smoothing`` is added to every bucket's trusted count, and proportionally to its raw count, so
    that a bucket with few observations has a ratio near 1.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.15
    foreign_ratio: float = 5.0
    max_foreign_share: float = 0.008
    smoothing: float = 4.0
    word_buckets: int = 2**20
    pair_buckets: int = 2**16

    def __post_init__(self) -> None:
        if (
            min(self.word_buckets, self.pair_buckets) < 1
            or self.word_buckets + self.pair_buckets > MAX_BUCKETS
        ):
            raise ValueError(
                f"Words and pairs need a bucket each, and may have {MAX_BUCKETS} together"
            )


def text_measures(docs: DataFrame) -> DataFrame:
    """Return the row key and five text metrics for each row. Words are split on ASCII whitespace.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``, the non-blank
    lines that duplicate an earlier line; and ``n_repeat_words``, the words in three-word windows that
    occur more than once.
    """
    return _compute_metrics_with_words(docs).drop("words")


def _compute_metrics_with_words(docs: DataFrame) -> DataFrame:
    """Return the ``text_measures`` columns plus the ``words`` array."""
    lines = F.filter(
        split("text", "\n"), lambda line: btrim(line, lit(ASCII_WHITESPACE)) != ""
    )
    tokenized = select_keyed_texts(docs).select(
        *ROW_KEY,
        split_words(col("text")).alias("words"),
        lines.alias("lines"),
        (
            octet_length("text") - octet_length(replace_all(col("text"), SYMBOLS, ""))
        ).alias("n_symbols"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(col("suspects")),
    }
    hashed = tokenized.withColumn("windows", _hash_windows(col("words")))
    with_candidates = hashed.withColumn(
        "suspects", _find_candidate_repeat_windows(col("words"), col("windows"))
    )
    # The generator blocks predicate pushdown. A pushed-down filter would re-split the text for every window.
    metrics = struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )
    return with_candidates.select(*ROW_KEY, "words", inline(array(metrics)))


def _array_tail(values: Column) -> Column:
    """Return the array without its first element."""
    return F.slice(values, 2, size(values))


def _hash_windows(words: Column) -> Column:
    """Pack each window's hash (high bits) and start index into a long, and sort. Longs sort much faster than structs."""

    def pack_window(word: Column, start: Column) -> Column:
        next_words = (words[start + offset] for offset in range(1, REPEAT_WINDOW))
        return shiftleft(xxhash64(word, *next_words), _START_BITS).bitwiseOR(start)

    n_windows = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))
    return sort_array(transform(F.slice(words, 1, n_windows), pack_window))


def _find_candidate_repeat_windows(words: Column, windows: Column) -> Column:
    """Return the ``text`` and ``start`` of windows that share a hash, sorted so that duplicates are adjacent."""

    def pair_if_same_hash(window: Column, next_window: Column) -> Column:
        return when(
            shiftright(window.bitwiseXOR(next_window), _START_BITS) == 0,
            array(window, next_window),
        )

    def unpack_window(window: Column) -> Column:
        start = window.bitwiseAND(2**_START_BITS - 1).cast("int")
        # Index directly: inside a lambda, a slice would copy the entire words array.
        text = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(text.alias("text"), start.alias("start"))

    candidates = array_distinct(
        flatten(
            array_compact(zip_with(windows, _array_tail(windows), pair_if_same_hash))
        )
    )
    return sort_array(transform(candidates, unpack_window))


def _count_words_in_repeats(windows: Column) -> Column:
    def is_repeated(window: Column, index: Column) -> Column:
        prev_text, next_text = (
            get(windows, index + offset)["text"] for offset in (-1, 1)
        )
        return (window["text"] == prev_text) | (window["text"] == next_text)

    def get_word_indices(window: Column) -> Column:
        return array(*(window["start"] + offset for offset in range(REPEAT_WINDOW)))

    return size(
        array_distinct(
            flatten(transform(F.filter(windows, is_repeated), get_word_indices))
        )
    )


def _explode_ngram_buckets(rows: DataFrame, rules: QualityRules) -> DataFrame:
    """Explode ``words`` into one row per word, with its unigram bucket (``word``) and bigram bucket (``pair``).

    The last word is paired with the end of the text. Other columns are passed through. Rows without words
    are preserved, with null buckets.
    """
    passthrough_cols = rows.drop("words").columns
    bigrams = inline_outer(arrays_zip("words", _array_tail(col("words")))).alias(
        "this", "next"
    )
    buckets = {
        "word": pmod(xxhash64("this"), lit(rules.word_buckets)),
        "pair": pmod(xxhash64("this", "next"), lit(rules.pair_buckets))
        + rules.word_buckets,
    }
    bucket_cols = (
        when(isnotnull("this"), bucket).alias(name) for name, bucket in buckets.items()
    )
    return rows.select(*passthrough_cols, bigrams).select(
        *passthrough_cols, *bucket_cols
    )


def fit_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit a ``weight`` for each observed ``bucket``: the natural log of trusted over raw probability, in millionths.

    All of ``docs`` is the raw corpus; documents whose ``doc_id`` is in ``trusted_ids`` are the target.
    Without trusted text every weight is 0.
    """
    trusted = broadcast_if_small(
        trusted_ids.select("doc_id").distinct().withColumn("trusted", lit(True))
    )
    texts = select_keyed_texts(docs).join(trusted, "doc_id", "left")
    words = _explode_ngram_buckets(
        texts.select("trusted", split_words(col("text")).alias("words")), rules
    )
    ngrams = words.select(
        "trusted", explode(array("word", "pair")).alias("bucket")
    ).filter(isnotnull("bucket"))
    with default_settings(docs.sparkSession, _HIGH_CARDINALITY_AGG_CONF):
        counts = save_step(
            ngrams.groupBy("bucket").agg(
                F.count("*").alias("raw"), F.count("trusted").alias("trusted")
            )
        )
    trusted_share = counts.agg(F.sum("trusted") / F.sum("raw")).first()[0] or 0.0
    ratio = (col("trusted") + rules.smoothing) / (
        col("raw") * trusted_share + rules.smoothing
    )
    return counts.select(
        "bucket", rint(log(ratio) * _WEIGHT_SCALE).cast("bigint").alias("weight")
    )


def evaluate_quality(
    docs: DataFrame, log_ratios: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``text_measures`` plus ``base_failed``, ``kept``, mean ``log_ratio`` and ``foreign_share`` per row.

    Texts that are null or have no words get counts of 0 and null scores, and are not kept. A score exactly
    at a threshold passes. Rows with null or duplicate ids are each evaluated on their own text. Other columns
    are ignored, and empty input produces empty output. Metrics and scores are computed in one pass without
    shuffling the texts. A long text is loaded in full in the JVM, along with an array of its words.
    """
    scored = _add_quality_scores(
        _compute_metrics_with_words(docs), _build_weight_array(log_ratios, rules), rules
    )
    n_words = col("n_words")
    foreign_share = col("foreign_share")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    exceeds_foreign_limit = (foreign_share > rules.max_foreign_share) & (
        rint(foreign_share * n_words) > 1
    )
    passed = (
        ~base_failed
        & (n_words > 0)
        & (col("log_ratio") >= rules.min_log_ratio)
        & ~exceeds_foreign_limit
    )
    metric_cols = scored.drop("log_ratio", "foreign_share").columns
    return scored.select(
        *metric_cols,
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        "log_ratio",
        "foreign_share",
    )


def _build_weight_array(log_ratios: DataFrame, rules: QualityRules) -> Column:
    """Build a dense weight array indexed by bucket, with 0 for unseen buckets. ``MAX_BUCKETS`` caps it at 16 MiB."""
    buckets = log_ratios.sparkSession.range(
        rules.word_buckets + rules.pair_buckets
    ).toDF("bucket")
    weights = buckets.join(log_ratios.hint("shuffle_hash"), "bucket", "left")
    packed_entry = shiftleft("bucket", 32) + zeroifnull("weight")
    sorted_entries = weights.agg(
        sort_array(collect_list(packed_entry)).alias("entries")
    )
    unpacked_weights = transform(
        "entries", lambda entry: shiftright(shiftleft(entry, 32), 32).cast("int")
    )
    return sorted_entries.select(unpacked_weights).scalar()


def _add_quality_scores(
    metrics: DataFrame, weights: Column, rules: QualityRules
) -> DataFrame:
    """Replace the ``words`` column with the ``log_ratio`` and ``foreign_share`` scores.

    Duplicate rows are aggregated together and then exploded back out. The grouping key includes the input
    partition, so heavily duplicated rows do not skew a single task.
    """
    metric_cols = metrics.drop("words").columns
    words = _explode_ngram_buckets(
        metrics.withColumn("origin", spark_partition_id()), rules
    )
    weighted = words.withColumns(
        {name: get(weights, col(name).cast("int")) for name in ("word", "pair")}
    )
    scores = weighted.groupBy("origin", *metric_cols).agg(
        ((F.sum("word") + F.sum("pair")) / (2 * F.count("*")) / _WEIGHT_SCALE).alias(
            "log_ratio"
        ),
        avg(
            (col("word") <= -math.log(rules.foreign_ratio) * _WEIGHT_SCALE).cast("int")
        ).alias("foreign_share"),
        (F.count("*") / greatest("n_words", lit(1))).cast("int").alias("n_rows"),
    )
    exploded = scores.withColumn("repeat", explode(array_repeat(lit(True), "n_rows")))
    return exploded.select(*metric_cols, "log_ratio", "foreign_share")


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, with all their columns."""
    evaluated = evaluate_quality(docs, fit_log_ratios(docs, trusted_ids, rules), rules)
    return anti_join_by_row_key(
        docs, save_step(evaluated.select(*ROW_KEY, "kept")).filter(~col("kept"))
    )


def get_trusted_doc_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled as high quality and non-toxic."""
    return labels.filter((col("quality") == 1) & (col("toxic") == 0)).select("doc_id")
