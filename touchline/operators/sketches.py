"""Approximate feed-wide statistics, computed in fixed memory with mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from touchline.functions.incidents import is_counted, is_in_play
from touchline.functions.time import season_end_year, season_label, seconds_between
from touchline.operators.evaluation import roll_up_seasons
from touchline.operators.matches import LEAGUE_SEASON, MATCH_ID, with_event_ts
from touchline.operators.odds import valid_quotes


def approx_feed_coverage(incidents: DataFrame, log_sketch_size: int = 13) -> DataFrame:
    """Estimate the distinct match count for each counted incident code, by season, by league and overall.

    Theta sketches are built once per season and merged for the rollups. They are exact up to
    ``2 ** log_sketch_size`` matches, have about 1% error above that, and ignore duplicates and row order.
    """
    events = with_event_ts(
        incidents.filter(
            is_in_play() & col("match_id").isNotNull() & is_counted(col("incident"))
        )
    )
    sketches = events.groupBy(
        "incident", "league", season_end_year(col("event_ts"))
    ).agg(
        F.min("event_ts").alias("first_seen"),
        count("*").alias("n_rows"),
        theta_sketch_agg(xxhash64(*MATCH_ID), log_sketch_size).alias("sketch"),
    )
    by_season = sketches.filter(col("first_seen").isNotNull()).withColumn(
        "season", season_label(col("first_seen"))
    )
    match_count = theta_sketch_estimate(theta_union_agg("sketch", log_sketch_size))
    coverage = roll_up_seasons(
        by_season,
        ["incident"],
        "overall",
        F.sum("n_rows").alias("n_rows"),
        match_count.alias("matches"),
    )
    return coverage.select("scope", "incident", *LEAGUE_SEASON, "n_rows", "matches")


def approx_quote_quantiles(
    quotes: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate percentiles of each bookmaker's odds and delivery latency, with rank error at most ``1 / accuracy``."""
    measures = ("book_odds", "delay_seconds")
    delay = seconds_between(col("quoted_at"), col("received_at")).alias("delay_seconds")
    fractions = [percentile / 100 for percentile in percentiles]
    bookmaker_stats = (
        valid_quotes(quotes)
        .select("quote_id", "bookmaker", "book_odds", delay)
        .distinct()
        .groupBy("bookmaker")
        .agg(
            count("*").alias("n"),
            *(
                percentile_approx(name, fractions, accuracy).alias(name)
                for name in measures
            )
        )
    )
    estimates = explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
        "pct", "estimate"
    )
    long_df = bookmaker_stats.unpivot(
        ["bookmaker", "n"], list(measures), "measure", "estimates"
    ).select("*", estimates)
    return long_df.select("bookmaker", "measure", "pct", "n", "estimate")
