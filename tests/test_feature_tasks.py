"""Tests for partition sizing when building pre-match features."""

from pyspark.sql.functions import spark_partition_id

from tests.builders import make_df, incident
from tests.comparing import assert_same_rows
from touchline.operators.features import prematch_features
from touchline.operators.matches import match_table


def test_partition_size_stays_bounded_as_match_count_grows(spark, limit_groups):
    n_matches = 100 * (spark.sparkContext.defaultParallelism + 8)
    incidents = [
        incident(f"GOAL{n % 3}", league=f"L{n % 9}", match_id=n, home_team=f"T{n % 7}")
        for n in range(n_matches)
    ]
    matches_df = match_table(make_df(spark, "incidents", incidents))
    expected = prematch_features(matches_df).toArrow()
    limit_groups(2000)
    actual = (
        prematch_features(matches_df).withColumn("task", spark_partition_id()).toArrow()
    )
    assert_same_rows(actual.drop_columns("task"), expected)
    assert actual["task"].to_pandas().value_counts().max() < 150
