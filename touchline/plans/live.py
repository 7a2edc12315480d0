"""Streaming jobs over the input tables.

By default a job processes the available files and stops; when rerun with the same ``output_dir``,
it resumes from its checkpoint. With a trigger ``interval`` such as "1 minute" it keeps running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.functions.betting import BET_RULES, SAFE_BET_THRESHOLD
from touchline.functions.time import time_bucket
from touchline.plans.folders import watch_league_folders
from touchline.plans.inputs import Inputs, split_by_arrival_order
from touchline.session import resolve_output_dir
from touchline.sources.match_files import unpack_delivery
from touchline.sources.tables import stream_table
from touchline.streaming import bets, incidents, quotes


def stream_match_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, waves: int = 2
) -> DataFrame:
    """Unpack a delivery into league folders in ``waves`` batches by arrival order, ingesting each file exactly once."""
    output_dir = resolve_output_dir(spark, output_dir, "stream_match_files")

    def ingest_batch(batch_df: DataFrame) -> DataFrame:
        unpack_delivery(batch_df, f"{output_dir}/landing")
        return watch_league_folders(spark, f"{output_dir}/landing", output_dir)

    files = Inputs(spark, tables_dir).table("match_files")
    *earlier_batches, last_batch = split_by_arrival_order(
        files, time_bucket(col("delivered_at"), 1), waves
    )
    for batch_df in earlier_batches:
        ingest_batch(batch_df)
    return ingest_batch(last_batch)


def stream_match_table(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update match statistics and results from the incident stream."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_match_table")
    return incidents.maintain_match_table(
        stream_table(spark, tables_dir, "incidents"), job_dir, interval
    )


def stream_ratings(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Keep every team's Elo rating up to date, including when late-arriving data changes an earlier result."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_ratings")
    return incidents.maintain_ratings(
        stream_table(spark, tables_dir, "incidents"), job_dir, interval
    )


def stream_attack_windows(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each team's attacking pressure in sliding ten-minute windows."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_attack_windows")
    return incidents.maintain_attack_windows(
        stream_table(spark, tables_dir, "incidents"), job_dir, interval
    )


def stream_feed_sessions(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each match's feed to detect outages that cause undercounted statistics."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_feed_sessions")
    return incidents.maintain_feed_sessions(
        stream_table(spark, tables_dir, "incidents"), job_dir, interval
    )


def stream_best_odds(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of the best current price for every match and outcome."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_best_odds")
    return quotes.maintain_best_odds(
        stream_table(spark, tables_dir, "odds_quotes"), job_dir, interval
    )


def stream_safe_bet_alerts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    threshold: float = SAFE_BET_THRESHOLD,
    rules: Sequence[str] = BET_RULES,
) -> DataFrame:
    """Emit one alert for each incoming quote that qualifies as a safe bet on an upcoming fixture."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_safe_bet_alerts")
    quote_stream = stream_table(spark, tables_dir, "odds_quotes")
    prices = Inputs(spark, tables_dir).fixture_prices()
    return quotes.raise_safe_bet_alerts(
        quote_stream, prices, job_dir, interval, threshold, rules
    )


def stream_goal_quotes(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join live goals to the prices quoted just after them, to measure bookmaker repricing latency."""
    streams = (
        stream_table(spark, tables_dir, table) for table in ("incidents", "odds_quotes")
    )
    return quotes.pair_goals_with_quotes(
        *streams, resolve_output_dir(spark, output_dir, "stream_goal_quotes"), interval
    )


def stream_bet_exposure(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the exposure on each upcoming fixture as bets are accepted, amended and voided."""
    bet_stream = stream_table(spark, tables_dir, "bet_updates")
    fixtures = Inputs(spark, tables_dir).table("fixtures")
    return bets.maintain_bet_exposure(
        bet_stream,
        fixtures,
        resolve_output_dir(spark, output_dir, "stream_bet_exposure"),
        interval,
    )
