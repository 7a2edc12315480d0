"""Descriptive analytics jobs for leagues, teams and in-match events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import (
    descriptive,
    features,
    goal_threat,
    in_match,
    trend_breaks,
)
from touchline.operators.matches import SCORE_COLUMNS, filter_usable_matches
from touchline.plans.inputs import Inputs, Leagues
from touchline.session import materialize, resolve_output_dir, run_concurrently
from touchline.sources.sinks import write_table


def league_analysis_report(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the league and team report tables, and return a summary row per league season."""
    output_dir = resolve_output_dir(spark, output_dir, "league_analysis_report")
    matches = materialize(
        Inputs(spark, tables_dir, leagues).matches().select(*SCORE_COLUMNS)
    )
    trends, performance, home_away, *_ = run_concurrently(
        spark,
        lambda: write_table(
            descriptive.league_trends(matches), f"{output_dir}/league_trends"
        ),
        lambda: write_table(
            descriptive.team_performance(matches), f"{output_dir}/team_performance"
        ),
        lambda: write_table(
            descriptive.home_away_split(matches), f"{output_dir}/home_away_split"
        ),
        lambda: write_table(
            descriptive.seasonal_patterns(matches), f"{output_dir}/seasonal_patterns"
        ),
        lambda: write_table(
            features.team_form(filter_usable_matches(matches)),
            f"{output_dir}/team_form",
        ),
    )
    return descriptive.season_summary(trends, performance, home_away)


def league_trends(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Compute each league's result and scoring rates by season."""
    return descriptive.league_trends(Inputs(spark, tables_dir, leagues).matches())


def league_trend_breaks(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    penalty: float = trend_breaks.PENALTY,
) -> DataFrame:
    """Detect change points in each league's monthly scoring, home win and draw rates."""
    return trend_breaks.detect_trend_breaks(
        Inputs(spark, tables_dir, leagues).matches(), penalty
    )


def seasonal_patterns(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Compute each league's result and scoring rates by month of the year."""
    return descriptive.seasonal_patterns(Inputs(spark, tables_dir, leagues).matches())


def team_performance(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Build each season's league table, with win rates and goal differences."""
    return descriptive.team_performance(Inputs(spark, tables_dir, leagues).matches())


def home_away_split(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Compare each team's home and away records per season."""
    return descriptive.home_away_split(Inputs(spark, tables_dir, leagues).matches())


def team_shot_profile(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Summarise shots for and against, shot conversion, corners and fouls per team and season."""
    return descriptive.team_shot_profile(Inputs(spark, tables_dir, leagues).matches())


def goal_timing(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Compute the distribution of goals over 15-minute intervals per league and season."""
    return in_match.goal_timing(Inputs(spark, tables_dir, leagues).table("incidents"))


def score_progression(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Summarise each match's score progression: first goal, half-time lead, largest leads and comebacks."""
    inputs = Inputs(spark, tables_dir, leagues)
    return in_match.score_progression(inputs.table("incidents"), inputs.usable_scores())


def possession_and_injuries(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Derive each match's possession share and injury counts from the incident log."""
    inputs = Inputs(spark, tables_dir, leagues)
    return in_match.possession_and_injuries(
        inputs.table("incidents"), inputs.usable_scores()
    )


def team_form(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    size: int = features.FORM_MATCHES,
) -> DataFrame:
    """Compute each team's rolling form over its previous matches, as of each kick-off."""
    return features.team_form(Inputs(spark, tables_dir, leagues).usable_scores(), size)


def goal_threat_features(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    size: int = features.FORM_MATCHES,
) -> DataFrame:
    """Compute pre-match goal threat: how likely recent play by each side and its opponents was to lead to a goal."""
    inputs = Inputs(spark, tables_dir, leagues)
    return goal_threat.goal_threat_features(
        inputs.table("incidents"), inputs.usable_scores(), size
    )


def schedule_context(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Compute each side's rest, fixture congestion and season-to-date record before each match."""
    return features.schedule_context(Inputs(spark, tables_dir, leagues).usable_scores())


def head_to_head(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Compute the two teams' head-to-head record before each match."""
    return features.head_to_head(Inputs(spark, tables_dir, leagues).usable_scores())
