"""Significance testing for forecasting models, using paired permutation tests with Holm's correction.

Under the null hypothesis that two models are equally good, each match's loss difference is equally likely to have
either sign. The p-value is the probability that random signs give a sum at least as extreme as the observed one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count_if,
    least,
    lit,
    pmod,
    posexplode,
    rank,
    rint,
    stack,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from touchline.functions.numeric import COMPARISON_DECIMALS, round_for_comparison
from touchline.functions.outcomes import brier, probability_columns
from touchline.operators.matches import MATCH_ID
from touchline.operators.skew import broadcast_if_small, group_limit, skew_aware_join
from touchline.session import materialize, save_step

# Keeps the standard error of a p-value at or below 0.004.
TRIALS = 2**14
SIGNIFICANCE_LEVEL = 0.05
MAX_BLOCK_ROWS = 2**18
_COMPARISON_KEY = ("scope", "league", "model_a", "model_b")
# Lookup table: row n holds the eight signs encoded by the bits of n.
_SIGNS = 1 - 2 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


def compute_model_significance(
    predictions: DataFrame, alpha: float = SIGNIFICANCE_LEVEL, trials: int = TRIALS
) -> DataFrame:
    """Compare the Brier scores of each pair of models on the matches that both forecast, per league and overall.

    ``p_adjusted`` corrects for the number of pairs in the same league or scope. ``better_model`` is set only
    where ``p_adjusted`` is below ``alpha``, which requires more than (number of pairs) / ``alpha`` trials.
    """
    losses = materialize(
        predictions.select(
            *MATCH_ID,
            "model_name",
            brier(probability_columns(), col("result")).alias("loss"),
        )
    )
    losses_a, losses_b = (
        losses.toDF(*MATCH_ID, f"model_{suffix}", f"loss_{suffix}") for suffix in "ab"
    )
    diff = rint(
        round_for_comparison(col("loss_a") - col("loss_b")) * 10**COMPARISON_DECIMALS
    ).cast("bigint")
    scopes = stack(lit(2), lit("league"), col("league"), lit("overall"), lit("all"))
    paired = save_step(
        losses_a.join(losses_b.hint("merge"), list(MATCH_ID))
        .filter(col("model_a") < col("model_b"))
        .select(
            scopes.alias("scope", "league"),
            "model_a",
            "model_b",
            "loss_a",
            "loss_b",
            diff.alias("difference"),
        )
    )
    scores = paired.groupBy(*_COMPARISON_KEY).agg(
        F.count("*").alias("matches"),
        avg("loss_a").alias("brier_a"),
        avg("loss_b").alias("brier_b"),
    )
    test_results = scores.join(
        sign_flip_test(paired, _COMPARISON_KEY, "difference", trials),
        list(_COMPARISON_KEY),
    )
    better_model = when(col("brier_a") < col("brier_b"), col("model_a")).otherwise(
        col("model_b")
    )
    adjusted = apply_holm_correction(test_results, ["scope", "league"])
    return adjusted.withColumn(
        "better_model", when(col("p_adjusted") < alpha, better_model)
    )


def sign_flip_test(
    df: DataFrame, keys: Sequence[str], value_col: str, trials: int = TRIALS
) -> DataFrame:
    """Compute the two-sided ``p_value`` of each group's sum of the integer column ``value_col``.

    Groups with at most ``trials`` sign patterns get an exact test. The rest use ``trials`` random patterns and
    count the observed pattern as one more. Large groups are split into blocks, each of which samples its own signs
    and emits one partial sum per trial. Sampling depends only on the values, so results are deterministic.
    ``df`` should already be materialized.
    """
    block_rows = min(
        MAX_BLOCK_ROWS, max(group_limit(df.sparkSession), trials.bit_length())
    )
    groups = materialize(
        df.groupBy(*keys).agg(
            F.abs(F.sum(value_col)).alias("observed"), F.count("*").alias("size")
        )
    )
    # Signs are resampled, so only magnitudes matter and duplicates can be aggregated into counts.
    magnitude_counts = df.groupBy(
        *keys, F.abs(value_col).cast("bigint").alias("magnitude")
    ).count()
    block_id = pmod(xxhash64("magnitude"), ceil(col("size") / block_rows))
    blocks = skew_aware_join(
        magnitude_counts, broadcast_if_small(groups), keys
    ).withColumn("block", block_id)

    def flip_signs(block: pa.Table) -> pa.Table:
        block, first = block.sort_by("magnitude"), block.slice(0, 1).to_pylist()[0]
        magnitudes = block["magnitude"].to_numpy()
        counts = block["count"].to_numpy()
        p_value = sums = None
        if first["size"] < trials.bit_length():
            p_value = np.mean(
                np.abs(_enumerate_signed_sums(np.repeat(magnitudes, counts)))
                >= first["observed"]
            )
        elif first["size"] <= block_rows:
            is_extreme = (
                np.abs(_sample_signed_sums(magnitudes, counts, trials, first["block"]))
                >= first["observed"]
            )
            p_value = (is_extreme.sum() + 1) / (trials + 1)
        else:
            sums = _sample_signed_sums(magnitudes, counts, trials, first["block"])
        result = (
            block.select([*keys, "observed"])
            .slice(0, 1)
            .append_column("p_value", pa.array([p_value], "double"))
        )
        return result.append_column("sums", pa.array([sums], pa.list_(pa.int64())))

    schema = (
        StructType(groups.drop("size").schema.fields)
        .add("p_value", "double")
        .add("sums", ArrayType(LongType()))
    )
    block_results = materialize(
        blocks.groupBy(*keys, "block").applyInArrow(flip_signs, schema)
    )
    partial_sums = block_results.select(*keys, "observed", posexplode("sums")).groupBy(
        *keys, "observed", "pos"
    )
    trial_results = partial_sums.agg(
        (F.abs(F.sum("col")) >= col("observed")).alias("as_far")
    )
    large_groups = trial_results.groupBy(*keys).agg(
        ((count_if("as_far") + 1) / (trials + 1)).alias("p_value")
    )
    return (
        block_results.filter(col("sums").isNull())
        .select(*keys, "p_value")
        .union(large_groups)
    )


def _enumerate_signed_sums(magnitudes: np.ndarray) -> np.ndarray:
    sums = np.zeros(1, np.int64)
    for magnitude in magnitudes:
        sums = np.concatenate([sums + magnitude, sums - magnitude])
    return sums


def _sample_signed_sums(
    magnitudes: np.ndarray, counts: np.ndarray, trials: int, seed: int
) -> np.ndarray:
    """Sample one randomly signed sum per trial. Each random byte selects one of the 256 signed sums of eight values."""
    rng = np.random.default_rng(seed)
    sums = np.zeros(trials, np.int64)
    is_frequent = counts > len(_SIGNS)
    for magnitude, count in zip(magnitudes[is_frequent], counts[is_frequent]):
        sums += magnitude * (2 * rng.binomial(count, 0.5, trials) - count)
    infrequent = np.repeat(magnitudes[~is_frequent], counts[~is_frequent])
    for chunk in np.pad(infrequent, (0, -len(infrequent) % 8)).reshape(-1, 8):
        sums += (_SIGNS @ chunk).take(np.frombuffer(rng.bytes(trials), np.uint8))
    return sums


def apply_holm_correction(
    test_results: DataFrame, family_keys: Sequence[str]
) -> DataFrame:
    """Add ``p_adjusted``: ``p_value`` corrected to control the family-wise error rate per ``family_keys`` group."""
    p_value_window = Window.partitionBy(*family_keys).orderBy("p_value")
    n_remaining = (
        F.count("*").over(Window.partitionBy(*family_keys))
        - rank().over(p_value_window)
        + 1
    )
    scaled = test_results.withColumn("p_adjusted", n_remaining * col("p_value"))
    return scaled.withColumn(
        "p_adjusted", least(F.max("p_adjusted").over(p_value_window), lit(1.0))
    )
