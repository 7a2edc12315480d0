"""Jobs that expose each intermediate stage of the files-to-odds pipeline, for debugging unexpected values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit

from touchline.functions import elo, time
from touchline.functions.elo import DEFAULT_ELO, EloParams
from touchline.operators import matches, pricing
from touchline.plans.ingest import unpack
from touchline.plans.inputs import Inputs, Leagues
from touchline.session import resolve_output_dir
from touchline.sources import combined, match_files


def read_match_files(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Parse every data line of the delivered files, keeping rejected lines with their reject reason."""
    return match_files.read_match_files(
        spark, *unpack(Inputs(spark, tables_dir, leagues))
    )


def _load_delivered_incidents(inputs: Inputs) -> DataFrame:
    return match_files.filter_accepted_lines(
        match_files.parse_lines(inputs.table("match_files")), "file_path"
    )


def union_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union the incident log and the delivered lines by column name; only the latter have a file path."""
    inputs = Inputs(spark, tables_dir)
    return matches.union_events(
        inputs.table("incidents"), _load_delivered_incidents(inputs)
    )


def write_combined(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the delivered lines as combined CSV tables and return each table's row count."""
    output_dir = resolve_output_dir(spark, output_dir, "write_combined")
    tables = combined.write_combined(
        _load_delivered_incidents(Inputs(spark, tables_dir)), output_dir, leagues
    )
    counts_df = (
        combined.read_back(spark, output_dir, list(tables))
        .groupBy("league")
        .agg(count("*").alias("n_rows"))
    )
    return counts_df.select(
        "league", concat("league", lit(combined.SUFFIX)).alias("table_name"), "n_rows"
    )


def filter_in_play(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Return the incidents that occurred after kick-off."""
    return matches.filter_in_play(Inputs(spark, tables_dir, leagues).table("incidents"))


def parse_event_time(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Return all incidents with the parsed timestamp ``event_ts``, which is null if parsing fails."""
    return matches.with_event_ts(Inputs(spark, tables_dir, leagues).table("incidents"))


def season_label(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Return all incidents with their parsed timestamp and the season derived from it."""
    return parse_event_time(spark, tables_dir, leagues).withColumn(
        "season", time.season_label(col("event_ts"))
    )


def incident_flags(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Return all incidents with one 0/1 flag column per match statistic."""
    return matches.with_incident_flags(
        Inputs(spark, tables_dir, leagues).table("incidents")
    )


def match_stats(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Return each match's kick-off time and 22 incident counts."""
    return matches.aggregate_match_stats(
        matches.extract_match_events(
            Inputs(spark, tables_dir, leagues).table("incidents")
        )
    )


def match_result(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Return each match's score and result."""
    return (
        Inputs(spark, tables_dir, leagues)
        .matches()
        .select(*matches.MATCH_KEY, "home_goals", "away_goals", "result")
    )


def match_order(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Return each match's sequence number in its league's rating replay."""
    return matches.match_order(
        Inputs(spark, tables_dir, leagues).matches().select(*matches.MATCH_KEY)
    )


def elo_ratings(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Return each match with both teams' pre-match ratings."""
    return Inputs(spark, tables_dir, leagues).rated(params)


def expected_score(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Return each rated match with the home team's Elo expected score."""
    home_expected = elo.expected_score(
        col("home_elo"), col("away_elo"), params.home_advantage
    )
    return elo_ratings(spark, tables_dir, leagues, params).withColumn(
        "expected_score", home_expected
    )


def elo_update(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Return each rated match with both teams' post-match ratings."""
    post_match_ratings = elo.elo_update(
        col("home_elo"), col("away_elo"), col("result"), params
    )
    return elo_ratings(spark, tables_dir, leagues, params).withColumns(
        post_match_ratings
    )


def outcome_probabilities(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Return each rated match with its home, draw and away probabilities."""
    return pricing.with_probabilities(
        elo_ratings(spark, tables_dir, leagues, params), params
    )


def fair_odds(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Return each rated match with its outcome probabilities and margin-free decimal odds."""
    return pricing.with_fair_odds(
        outcome_probabilities(spark, tables_dir, leagues, params)
    )
