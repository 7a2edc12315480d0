"""Helpers for data skew, where a hot key (one league, team or match) holds a large share of all rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from touchline.session import materialize

GROUP_LIMIT_SETTING = "spark.touchline.maxGroupRows"
DEFAULT_GROUP_LIMIT = 1_000_000
BROADCAST_LIMIT_SETTING = "spark.touchline.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
MAX_BROADCAST_KEYS = 100_000
_MIN_TASK_ROWS = 2000
_HASH_COLUMN = "_key_hash"

Transform = Callable[[DataFrame], DataFrame]


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def get_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group, for use as ``at_most``."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def split_by_size(
    df: DataFrame,
    keys: Sequence[str],
    limit: int | None = None,
    at_most: int | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows of groups within the limit and rows of larger groups (None if there are none).

    ``df`` is materialized, so select the needed columns first. Keys must not be null. No Spark job
    runs if ``at_most``, a known upper bound on group size, is within the limit.
    """
    limit = limit or group_limit(df.sparkSession)
    if at_most is not None and at_most <= limit:
        return df, None
    df = materialize(df)
    if df.count() <= limit:
        return df, None
    hot_keys = materialize(
        df.groupBy(*keys).count().filter(col("count") > limit).select(*keys)
    )
    n_hot_keys = hot_keys.count()
    if n_hot_keys == 0:
        return df, None
    if n_hot_keys <= MAX_BROADCAST_KEYS:
        hot_keys = broadcast(hot_keys)
    small_df, large_df = (
        df.join(hot_keys, list(keys), how).select(*df.columns)
        for how in ("anti", "semi")
    )
    return small_df, large_df


def transform_by_group_size(
    df: DataFrame, keys: Sequence[str], small_fn: Transform, large_fn: Transform
) -> DataFrame:
    """Apply ``small_fn`` to groups that fit in one task and its distributed equivalent, ``large_fn``, to the rest."""
    small_df, large_df = split_by_size(df, keys)
    return (
        small_fn(small_df)
        if large_df is None
        else small_fn(small_df).unionByName(large_fn(large_df))
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys`` so that partition size does not grow with the row count.

    Spark sizes partitions by compressed bytes and never exceeds the session's shuffle partition count.
    Inputs that need at most one task per core are returned unchanged.
    """
    spark = df.sparkSession
    n_partitions = math.ceil(n_rows / max(group_limit(spark), _MIN_TASK_ROWS))
    return (
        df.repartition(n_partitions, *keys)
        if n_partitions > spark.sparkContext.defaultParallelism
        else df
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Hint a broadcast join if the estimated size of ``lookup`` is within the limit, otherwise a sort-merge join.

    Supports strings, fixed-width types and arrays of either. ``lookup`` is read twice, so it
    should be a materialized table or a cheap view of one.
    """
    row_bytes = lit(64 + 8 * len(lookup.columns)).cast("bigint")
    for name, sql_type in lookup.dtypes:
        if sql_type == "array<string>":
            row_bytes += zeroifnull(
                16 * array_size(name).cast("bigint")
                + octet_length(array_join(name, ""))
            )
        elif sql_type.startswith("array"):
            row_bytes += 8 * zeroifnull(array_size(name)).cast("bigint")
        elif sql_type in ("string", "binary"):
            row_bytes += zeroifnull(octet_length(name))
    total_bytes = lookup.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    limit = int(
        lookup.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return broadcast(lookup) if total_bytes <= limit else lookup.hint("merge")


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup with one row per key in a way that lets Spark split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and
    no downstream step relies on that partitioning. Adding a hash as an extra join key ensures both.
    """
    left, right = (
        side.withColumn(_HASH_COLUMN, xxhash64(*keys)) for side in (df, lookup)
    )
    joined = left.join(right, [_HASH_COLUMN, *keys], how)
    return joined.select(*dict.fromkeys([*df.columns, *joined.columns])).drop(
        _HASH_COLUMN
    )


def sorted_aggregate(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and aggregate strings or structs, for which Spark uses sort-based aggregation.

    The sort is fast only if the leading key has high cardinality, which league does not, so a hash of
    all keys is prepended. Partial aggregation still runs before the shuffle.
    """
    return (
        df.groupBy(xxhash64(*keys).alias(_HASH_COLUMN), *keys)
        .agg(*aggregates)
        .drop(_HASH_COLUMN)
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming joins and deduplication have no partial aggregation step, so all duplicates of a
    heavily repeated row would otherwise be shuffled to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
