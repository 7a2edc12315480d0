"""Feature drift between the outcome models' training and holdout data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, zeroifnull

from touchline.functions.numeric import safe_divide
from touchline.operators.features import FEATURES
from touchline.operators.matches import LEAGUE_SEASON
from touchline.operators.ordered import build_ordered_groups
from touchline.operators.skew import broadcast_if_small, skew_aware_join
from touchline.session import materialize

DECIMALS = 6
_SPLITS = ("train", "holdout")
_COMPARISON_KEY = (*LEAGUE_SEASON, "feature")


def feature_drift(
    training: DataFrame, holdout: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Measure drift per league, holdout season and feature against all of the league's training matches.

    Returns each split's non-null count, null count and mean, plus the Kolmogorov-Smirnov ``distance``:
    the maximum difference between the empirical CDFs, or null if either split has no values. Values are
    rounded to ``DECIMALS`` and counted first, so only distinct values are sorted.
    """
    holdout_counts = materialize(
        _value_counts(holdout, LEAGUE_SEASON, features, "holdout")
    )
    seasons = materialize(
        holdout_counts.groupBy("league").agg(collect_set("season").alias("season"))
    )
    train_counts = _value_counts(training, ["league"], features, "train")
    train_by_season = skew_aware_join(
        train_counts, broadcast_if_small(seasons), ["league"]
    ).withColumn("season", explode("season"))
    grouped = holdout_counts.unionByName(
        train_by_season, allowMissingColumns=True
    ).groupBy(*_COMPARISON_KEY, "value")
    counts = materialize(
        grouped.agg(*(zeroifnull(F.sum(name)).alias(name) for name in _SPLITS))
    )

    value = col("value")
    n_values = {
        name: F.sum(col(name) * value.isNotNull().cast("int")) for name in _SPLITS
    }
    summary = counts.groupBy(*_COMPARISON_KEY).agg(
        *(n_values[name].alias(f"{name}_values") for name in _SPLITS),
        *((F.sum(name) - n_values[name]).alias(f"{name}_nulls") for name in _SPLITS),
        *(
            safe_divide(F.sum(value * col(name)), n_values[name]).alias(f"{name}_mean")
            for name in _SPLITS
        ),
    )
    summary = materialize(summary)
    ordered_counts = build_ordered_groups(
        counts.filter(value.isNotNull()), _COMPARISON_KEY, ["value"]
    )
    cumulative_counts = ordered_counts.running(
        {name: col(name) for name in _SPLITS}
    ).rows()
    train_cdf, holdout_cdf = (
        safe_divide(col(name), col(f"{name}_values")) for name in _SPLITS
    )
    cdf_groups = skew_aware_join(
        cumulative_counts, broadcast_if_small(summary), _COMPARISON_KEY
    ).groupBy(*_COMPARISON_KEY)
    return summary.join(
        cdf_groups.agg(F.max(F.abs(train_cdf - holdout_cdf)).alias("distance")),
        list(_COMPARISON_KEY),
        "left",
    )


def _value_counts(
    matches: DataFrame, keys: Sequence[str], features: Sequence[str], count_column: str
) -> DataFrame:
    rounded = matches.select(
        *keys, *(F.round(col(f).cast("double"), DECIMALS).alias(f) for f in features)
    )
    unpivoted = rounded.unpivot(list(keys), list(features), "feature", "value")
    return unpivoted.groupBy(*keys, "feature", "value").agg(
        count("*").alias(count_column)
    )
