"""Tests that skew-aware operators match their built-in equivalents and distribute the work for hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    count,
    desc,
    lit,
    percentile,
    rank,
    repeat,
    zeroifnull,
)

from tests.builders import make_df
from tests.comparing import assert_same_rows
from touchline.operators.ordered import (
    aggregate_with_quantiles,
    build_ordered_groups,
    rank_descending,
)
from touchline.operators.skew import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    deduplicate_within_batches,
    skew_aware_join,
    sorted_aggregate,
    split_by_size,
)


@pytest.fixture
def rows(spark, limit_groups):
    limit_groups(5)
    rng = random.Random(3)
    group_sizes = {"hot": 200, "warm": 7, "at the limit": 5, "single": 1}
    records = [
        (
            key,
            step,
            rng.choice([None, -4, 0, 1, 1, 9]),
            rng.choice("xy"),
            float(rng.randrange(12)),
        )
        for key, size in group_sizes.items()
        for step in rng.sample(range(1000), size)
    ]
    return make_df(
        spark,
        {
            "key": "string",
            "step": "int",
            "amount": "bigint",
            "part": "string",
            "level": "double",
        },
        records,
    )


def test_split_by_size_isolates_only_groups_above_limit(rows):
    small_groups_df, large_groups_df = split_by_size(rows, ["key"])
    assert {row.key for row in small_groups_df.collect()} == {"at the limit", "single"}
    assert_same_rows(small_groups_df.unionByName(large_groups_df), rows)
    assert split_by_size(rows, ["key"], limit=200)[1] is None


def test_hot_key_is_split_into_balanced_slices(rows):
    slice_sizes = (
        build_ordered_groups(rows, ["key"], ["step"])
        .sliced.filter("key = 'hot'")
        .groupBy("_slice")
        .count()
        .collect()
    )
    assert len(slice_sizes) == 4 and max(row["count"] for row in slice_sizes) < 70


def test_slice_count_scales_with_group_size(spark, limit_groups):
    limit_groups(500)
    sliced_df = build_ordered_groups(
        spark.range(6000).withColumn("key", lit("hot")), ["key"], ["id"]
    ).sliced
    assert sliced_df.groupBy("_slice").count().agg(F.max("count")).first()[0] <= 500


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (10**4, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, configure, capsys, limit, join
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    lookup_df = spark.range(10).withColumn("wide", array_repeat("id", 200))
    spark.range(10).join(broadcast_if_small(lookup_df), "id").explain()
    assert join in capsys.readouterr().out


def test_broadcast_size_estimate_includes_strings_in_arrays(spark, configure, capsys):
    configure(BROADCAST_LIMIT_SETTING, 10_000)
    lookup_df = spark.range(10).withColumn(
        "names", array(repeat(lit("x"), 2000), lit(None))
    )
    spark.range(10).join(broadcast_if_small(lookup_df), "id").explain()
    assert "SortMergeJoin" in capsys.readouterr().out


@pytest.mark.parametrize(
    "include_current, within", [(True, []), (False, []), (False, ["part"])]
)
def test_running_totals_match_builtin_window(rows, include_current, within):
    amount = col("amount")
    order_by = [desc("step")]
    actual_df = (
        build_ordered_groups(rows, ["key"], order_by)
        .running({"total": amount}, {"peak": amount}, include_current, within)
        .rows()
    )
    window = (
        Window.partitionBy("key", *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, include_current - 1)
    )
    expected_columns = {
        "total": zeroifnull(F.sum(amount).over(window)),
        "peak": F.max(amount).over(window),
    }
    assert_same_rows(actual_df, rows.withColumns(expected_columns))


@pytest.mark.parametrize("size", [1, 5, 80])
def test_trailing_aggregates_match_builtin_window(rows, size):
    aggregates = {"mean": avg("amount"), "seen": count("step")}
    window = Window.partitionBy("key").orderBy("step").rowsBetween(-size, -1)
    expected_df = rows.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )
    assert_same_rows(
        build_ordered_groups(rows, ["key"], ["step"]).trailing(size, aggregates).rows(),
        expected_df,
    )


def test_ranks_match_builtin_window(rows):
    expected_rank = (
        rank()
        .over(Window.partitionBy("key").orderBy(desc("level"), desc("part")))
        .cast("bigint")
    )
    assert_same_rows(
        rank_descending(rows, ["key"], ["level", "part"], "place"),
        rows.withColumn("place", expected_rank),
    )


def test_quantiles_match_builtin_percentile(rows):
    quantiles = {
        "lowest": 0.0,
        "third": 1 / 3,
        "median": 0.5,
        "upper": 0.9,
        "highest": 1.0,
    }
    row_count = count("*").alias("n")
    expected_df = rows.groupBy("key").agg(
        row_count,
        *(percentile("level", q).alias(name) for name, q in quantiles.items()),
    )
    assert_same_rows(
        aggregate_with_quantiles(rows, ["key"], "level", quantiles, [row_count]),
        expected_df,
    )


def test_skewed_join_key_is_split_even_between_two_aggregations(
    spark, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = spark.range(40_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id % 97, 1) AS key", "id AS amount"
    )
    lookup_df = (
        spark.range(970)
        .groupBy((col("id") % 97).alias("key"))
        .agg(F.max("id").alias("top"))
    )
    totals_df = sorted_aggregate(
        skew_aware_join(facts_df, lookup_df, ["key"]),
        ["key"],
        F.sum("amount"),
        F.max("top"),
    )
    assert sum(row[1] for row in totals_df.collect()) == sum(range(40_000))
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_duplicates_are_removed_before_shuffle(spark):
    df = make_df(
        spark, {"id": "int", "name": "string"}, [(1, None)] * 500 + [(1, "a"), (2, "a")]
    ).coalesce(1)
    assert_same_rows(deduplicate_within_batches(df), df.distinct())
