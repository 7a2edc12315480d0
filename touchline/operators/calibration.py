"""Forecast calibration by isotonic regression, with one non-decreasing curve per model and outcome."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from touchline.functions.outcomes import (
    OUTCOMES,
    PROBABILITIES,
    explode_outcomes,
    select_by_outcome,
    probability_columns,
)
from touchline.operators.batches import iter_keyed_rows, to_batches
from touchline.operators.skew import broadcast_if_small, skew_aware_join

CURVE_KEY = ("model_name", "outcome")
_SEGMENT_COLUMNS = ("low", "high", "hits", "cases")
_SEGMENT_SCHEMA = "model_name string, outcome string, low double, high double, hits bigint, cases bigint"


def fit_calibration_curves(predictions: DataFrame) -> DataFrame:
    """Fit isotonic curves and return their knots: a predicted ``probability`` and its calibrated ``value``.

    Adjacent violators can be pooled in any order, so each range partition is pooled independently
    first. The remaining segments have distinct rates, and n samples yield only about n^(2/3) of
    those, so a single task can run the final pass for a curve.
    """
    probability = select_by_outcome(col("outcome"), probability_columns())
    segments = (
        predictions.select("*", explode_outcomes())
        .groupBy(*CURVE_KEY, probability.alias("low"))
        .agg(
            count_if(col("outcome") == col("result")).alias("hits"),
            count("*").alias("cases"),
        )
        .withColumn("high", col("low"))
    )
    pooled = _pool_adjacent_violators(
        _pool_adjacent_violators(
            segments.repartitionByRange(*CURVE_KEY, "low")
        ).repartition(*CURVE_KEY)
    )
    knots = explode(array_distinct(array("low", "high"))).alias("probability")
    return pooled.select(*CURVE_KEY, knots, (col("hits") / col("cases")).alias("value"))


def _pool_adjacent_violators(segments: DataFrame) -> DataFrame:
    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for curve_key, rows in groupby(
            iter_keyed_rows(batches, CURVE_KEY, _SEGMENT_COLUMNS), itemgetter(0)
        ):
            pools: list[tuple] = []
            for _, low, high, hits, cases in rows:
                while pools and pools[-1][2] * cases >= hits * pools[-1][3]:
                    low, _, prev_hits, prev_cases = pools.pop()
                    hits, cases = hits + prev_hits, cases + prev_cases
                pools.append((low, high, hits, cases))
            yield from ((*curve_key, *pool) for pool in pools)

    sorted_segments = segments.sortWithinPartitions(*CURVE_KEY, "low")
    return sorted_segments.mapInArrow(
        lambda batches: to_batches(
            pool_partition(batches), [*CURVE_KEY, *_SEGMENT_COLUMNS]
        ),
        _SEGMENT_SCHEMA,
    )


def _interpolate(xs: Column, ys: Column, x: Column) -> Column:
    """Interpolate linearly between knots, clamping to the endpoint values outside their range."""
    insertion_index = size(F.filter(xs, lambda knot: knot <= x))
    left = greatest(insertion_index - 1, lit(0))
    right = least(insertion_index, size(xs) - 1)
    fraction = zeroifnull(try_divide(x - xs[left], xs[right] - xs[left]))
    return ys[left] + fraction * (ys[right] - ys[left])


def apply_calibration_curves(predictions: DataFrame, curves: DataFrame) -> DataFrame:
    """Calibrate the probabilities, normalise them to sum to 1, and add a ``calibrated`` flag.

    A forecast is left unchanged if its model has no curves or all three calibrated values are 0.
    """
    knot_columns = {}
    for outcome in OUTCOMES:
        knots = sort_array(
            collect_list(
                when(col("outcome") == outcome, struct("probability", "value"))
            )
        )
        knot_columns |= {
            f"x_{outcome}": knots["probability"],
            f"y_{outcome}": knots["value"],
        }
    model_curves = curves.groupBy("model_name").agg(
        *(column.alias(name) for name, column in knot_columns.items())
    )
    interpolated = {
        f"new_{name}": _interpolate(col(f"x_{outcome}"), col(f"y_{outcome}"), col(name))
        for outcome, name in zip(OUTCOMES, PROBABILITIES)
    }
    total = sum(map(col, interpolated))
    normalised = {
        name: coalesce(try_divide(col(new_name), total), name)
        for name, new_name in zip(PROBABILITIES, interpolated)
    }
    calibrated = skew_aware_join(
        predictions, broadcast_if_small(model_curves), ["model_name"], "left"
    ).withColumns(interpolated)
    return calibrated.withColumns(normalised).select(
        *predictions.columns, (total > 0).eqNullSafe(True).alias("calibrated")
    )
