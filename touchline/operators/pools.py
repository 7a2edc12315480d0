"""Group teams into pools, the connected components of the match graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from touchline.operators.components import connected_components
from touchline.operators.matches import LEAGUE_TEAM, TEAMS
from touchline.operators.skew import skew_aware_join
from touchline.session import materialize


def assign_team_pools(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each ``team`` a ``pool`` per group, named after the pool's first team. Key columns must be strings."""
    edges = matches.select(
        *keys, greatest(*TEAMS).alias("high"), least(*TEAMS).alias("low")
    )
    return connected_components(edges, keys).toDF(*keys, "team", "pool")


def rating_pools(matches: DataFrame) -> DataFrame:
    """Return each team's pool in its league and the pool's size. Ratings are only comparable within a pool."""
    pair_counts = materialize(matches.groupBy("league", *TEAMS).count())
    home_match_counts = pair_counts.groupBy(
        "league", col("home_team").alias("team")
    ).agg(F.sum("count").alias("hosted"))
    team_pools = materialize(
        assign_team_pools(pair_counts, ["league"]).join(
            home_match_counts, list(LEAGUE_TEAM), "left"
        )
    )
    pool_sizes = team_pools.groupBy("league", "pool").agg(
        count("*").alias("pool_teams"), F.sum("hosted").alias("pool_matches")
    )
    return skew_aware_join(team_pools, pool_sizes, ["league", "pool"]).select(
        *LEAGUE_TEAM, col("pool").alias("pool_name"), "pool_teams", "pool_matches"
    )
