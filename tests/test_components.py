"""Tests for connected components on a graph whose edges span multiple partitions."""

import pytest
from pyspark.sql.functions import col

from touchline.operators import components


@pytest.fixture
def links(spark):
    """Return edges for two chains (even and odd nodes below 26) in three partitions, plus an isolated node."""
    chains_df = spark.range(24, numPartitions=3).select(
        (col("id") + 2).alias("high"), col("id").alias("low")
    )
    return chains_df.union(spark.range(99, 100, numPartitions=1).select("id", "id"))


@pytest.mark.parametrize(("limit", "stride"), [(1_000_000, 8), (4, 4)])
def test_components_are_computed_locally_then_merged_by_joins(
    links, monkeypatch, limit_groups, limit, stride
):
    original_contract = components._contract
    roots = set()

    def spy_contract(stars_df, keys):
        roots.update(row.low for row in stars_df.collect())
        return original_contract(stars_df, keys)

    monkeypatch.setattr(components, "_contract", spy_contract)
    limit_groups(limit)
    actual = sorted(components.connected_components(links).collect())
    assert actual == [*((node, node % 2) for node in range(26)), (99, 99)]
    assert roots == {*range(0, 24, stride), *range(1, 24, stride), 99}
