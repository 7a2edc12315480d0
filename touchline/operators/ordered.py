"""Exact, parallel window computations for skewed groups.

A standard window sorts each group in a single task, so it is used only for groups within the size
limit. Larger groups are range-partitioned into consecutive slices. Each slice is processed
independently, and only per-slice summaries are combined to propagate results across slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    percentile,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from touchline.operators.skew import (
    Transform,
    transform_by_group_size,
    group_limit,
    repartition_by_row_count,
    skew_aware_join,
    split_by_size,
)
from touchline.session import materialize

_SLICE = "_slice"
# Slices target half the group limit because sampled range boundaries are uneven. Below this size, a slice is not worth the task overhead.
_MIN_SLICE_ROWS = 200


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of rows with a fixed sort order. Create with ``build_ordered_groups``, add columns, then call ``rows()``."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    whole: DataFrame
    sliced: DataFrame | None

    def bounded(self, n_rows: int) -> OrderedGroups:
        """Repartition the unsliced groups using the estimated row count so their sorts do not spill to disk."""
        return replace(
            self, whole=repartition_by_row_count(self.whole, self.keys, n_rows)
        )

    def running(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        include_current: bool = True,
        within: Sequence[str] = (),
        minima: Mapping[str, Column] | None = None,
    ) -> OrderedGroups:
        """Add running sums (0 for an empty frame) and running maxima and minima (null for an empty frame).

        ``within`` lists additional partition columns; the aggregates restart for each combination of their values.
        """
        sums, maxima, minima = sums or {}, maxima or {}, minima or {}
        keys = [*self.keys, *within]
        aggregates = {name: F.sum(value) for name, value in sums.items()}
        aggregates |= {name: F.max(value) for name, value in maxima.items()}
        aggregates |= {name: F.min(value) for name, value in minima.items()}
        frame_end = Window.currentRow if include_current else -1

        def compute_running(df: DataFrame, *partition_keys: str) -> DataFrame:
            window = self._window(*partition_keys).rowsBetween(
                Window.unboundedPreceding, frame_end
            )
            windowed_df = df.withColumns(
                {name: value.over(window) for name, value in aggregates.items()}
            )
            return windowed_df.withColumns(
                {name: coalesce(name, lit(0)) for name in sums}
            )

        def compute_running_by_slice(df: DataFrame) -> DataFrame:
            preceding_slices = (
                Window.partitionBy(*keys)
                .orderBy(_SLICE)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            slice_totals = df.groupBy(*keys, _SLICE).agg(
                *(value.alias(name) for name, value in aggregates.items())
            )
            prefix_aggregates = slice_totals.select(
                *keys,
                _SLICE,
                *(
                    coalesce(F.sum(name).over(preceding_slices), lit(0)).alias(
                        f"_earlier_{name}"
                    )
                    for name in sums
                ),
                *(
                    F.max(name).over(preceding_slices).alias(f"_earlier_{name}")
                    for name in maxima
                ),
                *(
                    F.min(name).over(preceding_slices).alias(f"_earlier_{name}")
                    for name in minima
                ),
            )
            return (
                compute_running(df, *keys, _SLICE)
                .join(prefix_aggregates, [*keys, _SLICE])
                .withColumns(
                    {name: col(f"_earlier_{name}") + col(name) for name in sums}
                )
                .withColumns(
                    {name: greatest(f"_earlier_{name}", name) for name in maxima}
                )
                .withColumns({name: least(f"_earlier_{name}", name) for name in minima})
                .drop(*(f"_earlier_{name}" for name in aggregates))
            )

        return self._apply(
            lambda df: compute_running(df, *keys), compute_running_by_slice
        )

    def trailing(self, size: int, aggregates: Mapping[str, Column]) -> OrderedGroups:
        """Add aggregates over a trailing window of up to ``size`` rows, excluding the current row."""

        def compute_trailing(df: DataFrame, *partition_keys: str) -> DataFrame:
            window = self._window(*partition_keys).rowsBetween(-size, -1)
            return df.withColumns(
                {name: value.over(window) for name, value in aggregates.items()}
            )

        def compute_trailing_by_slice(df: DataFrame) -> DataFrame:
            # Only a slice's first rows have frames that extend into earlier slices, and they only need rows near slice boundaries.
            numbered_rows = df.withColumns(
                {
                    "_place": row_number().over(self._window(*self.keys, _SLICE)),
                    "_slice_rows": count("*").over(
                        Window.partitionBy(*self.keys, _SLICE)
                    ),
                }
            )
            is_head = col("_place") <= size
            is_tail = col("_place") > col("_slice_rows") - size
            interior_rows = compute_trailing(numbered_rows, *self.keys, _SLICE).filter(
                ~is_head
            )
            head_rows = compute_trailing(
                numbered_rows.filter(is_head | is_tail), *self.keys
            ).filter(is_head)
            return interior_rows.unionByName(head_rows).drop("_place", "_slice_rows")

        return self._apply(
            lambda df: compute_trailing(df, *self.keys), compute_trailing_by_slice
        )

    def rows(self) -> DataFrame:
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(_SLICE))
        )

    def _window(self, *partition_keys: str) -> WindowSpec:
        # Spark's fast prefix sort only uses the first key, so put the low-cardinality league column last.
        return Window.partitionBy(
            *sorted(partition_keys, key=lambda name: name == "league")
        ).orderBy(*self.order)

    def _apply(
        self, transform_whole: Transform, transform_sliced: Transform
    ) -> OrderedGroups:
        sliced = None if self.sliced is None else transform_sliced(self.sliced)
        return replace(self, whole=transform_whole(self.whole), sliced=sliced)


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    at_most: int | None = None,
) -> OrderedGroups:
    """Prepare ``df`` for window computations. ``order`` must have no ties within a group.

    Passing a known upper bound on group size as ``at_most`` can avoid the size check.
    """
    small_groups, large_groups = split_by_size(df, keys, at_most=at_most)
    if large_groups is not None:
        spark = df.sparkSession
        min_slices = math.ceil(
            large_groups.count() / max(group_limit(spark) // 2, _MIN_SLICE_ROWS)
        )
        n_slices = max(min_slices, int(spark.conf.get("spark.sql.shuffle.partitions")))
        # Range boundaries are sampled, so materialize the slices to keep them consistent for all downstream reads.
        large_groups = materialize(
            large_groups.repartitionByRange(n_slices, *keys, *order).withColumn(
                _SLICE, spark_partition_id()
            )
        )
    return OrderedGroups(keys, order, small_groups, large_groups)


def rank_descending(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rank_column: str
) -> DataFrame:
    """Add ``rank_column``, the 1-based descending rank by ``order_by`` within each group, with gaps after ties."""
    order = [desc(column) for column in order_by]

    def rank_small_groups(groups: DataFrame) -> DataFrame:
        return groups.withColumn(
            rank_column,
            rank().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint"),
        )

    def rank_large_groups(groups: DataFrame) -> DataFrame:
        value_counts = build_ordered_groups(
            groups.groupBy(*keys, *order_by).count(), keys, order
        )
        preceding_counts = value_counts.running(
            {"_ahead": col("count")}, include_current=False
        ).rows()
        return skew_aware_join(
            groups,
            preceding_counts.select(
                *keys, *order_by, (col("_ahead") + 1).alias(rank_column)
            ),
            [*keys, *order_by],
        )

    return transform_by_group_size(df, keys, rank_small_groups, rank_large_groups)


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Compute ``aggregates`` and exact, linearly interpolated quantiles of ``value_column`` for each group."""

    def aggregate_small_groups(groups: DataFrame) -> DataFrame:
        summary = groups.groupBy(*keys).agg(
            *aggregates,
            percentile(value_column, list(quantiles.values())).alias("_found"),
        )
        return summary.withColumns(
            {name: col("_found")[i] for i, name in enumerate(quantiles)}
        ).drop("_found")

    def aggregate_large_groups(groups: DataFrame) -> DataFrame:
        summary = groups.groupBy(*keys).agg(*aggregates, count("*").alias("_rows"))
        value_counts = build_ordered_groups(
            groups.groupBy(*keys, value_column).count(), keys, [value_column]
        )
        value_positions = value_counts.running(
            {"_first_place": col("count")}, include_current=False
        ).rows()
        value_positions = skew_aware_join(
            value_positions, summary.select(*keys, "_rows"), keys
        )

        def interpolate(fraction: float) -> Column:
            position = (col("_rows") - 1) * fraction
            lower = F.max(
                when(col("_first_place") <= floor(position), col(value_column))
            )
            upper = F.max(
                when(col("_first_place") <= ceil(position), col(value_column))
            )
            return lower + (position - floor(position)) * (upper - lower)

        quantile_values = value_positions.groupBy(*keys, "_rows").agg(
            *(interpolate(q).alias(name) for name, q in quantiles.items())
        )
        return summary.drop("_rows").join(quantile_values.drop("_rows"), list(keys))

    return transform_by_group_size(
        df, keys, aggregate_small_groups, aggregate_large_groups
    )
