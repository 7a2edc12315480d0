"""League and team summaries of the match table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    lit,
    min_by,
    month,
    struct,
    when,
)

from touchline.functions.incidents import SHOT_STATISTICS, SIDES
from touchline.functions.numeric import safe_divide, share
from touchline.operators.matches import LEAGUE_SEASON, unpivot_team_sides
from touchline.operators.ordered import rank_descending

TEAM_SEASON_KEY = (*LEAGUE_SEASON, "team")


def _result_rates(matches: DataFrame, *keys: Column | str) -> DataFrame:
    return matches.groupBy(*keys).agg(
        count("*").alias("matches"),
        share(col("result") == "H").alias("home_win_rate"),
        share(col("result") == "D").alias("draw_rate"),
        share(col("result") == "A").alias("away_win_rate"),
        avg(col("home_goals") + col("away_goals")).alias("goals_per_match"),
    )


def league_trends(matches: DataFrame) -> DataFrame:
    """Compute result rates and scoring per league and season, with the scoring change from the previous season."""
    prev_goals_per_match = lag("goals_per_match").over(
        Window.partitionBy("league").orderBy("season")
    )
    return _result_rates(matches, *LEAGUE_SEASON).withColumn(
        "goals_change", col("goals_per_match") - prev_goals_per_match
    )


def seasonal_patterns(matches: DataFrame) -> DataFrame:
    """Compute result rates and scoring per league and calendar month across all years."""
    return _result_rates(matches, "league", month("kickoff_ts").alias("calendar_month"))


def _team_record_aggregates(condition: Column, prefix: str = "") -> Sequence[Column]:
    """Build aggregate expressions for a team's results and goals over the rows matching ``condition``."""
    goal_diff = col("goal_diff")
    played = count_if(condition)
    won = count_if(condition & (goal_diff > 0))
    measures = {
        "played": played,
        "won": won,
        "drawn": count_if(condition & (goal_diff == 0)),
        "lost": count_if(condition & (goal_diff < 0)),
        "win_rate": safe_divide(won, played),
    }
    for name in ("goals_for", "goals_against", "goal_diff"):
        measures[name] = F.sum(when(condition, col(name)).otherwise(0))
    return [expr.alias(prefix + name) for name, expr in measures.items()]


def team_performance(matches: DataFrame) -> DataFrame:
    """Build each season's league table. ``standing`` ranks by points, goal difference and goals scored."""
    team_stats = (
        unpivot_team_sides(matches)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*_team_record_aggregates(lit(True)), F.sum("points").alias("points"))
    )
    return rank_descending(
        team_stats, LEAGUE_SEASON, ["points", "goal_diff", "goals_for"], "standing"
    )


def home_away_split(matches: DataFrame) -> DataFrame:
    """Compute each team's home and away records per season."""
    aggregates = (
        measure
        for side in SIDES
        for measure in _team_record_aggregates(col("side") == side, f"{side}_")
    )
    return unpivot_team_sides(matches).groupBy(*TEAM_SEASON_KEY).agg(*aggregates)


def team_shot_profile(matches: DataFrame) -> DataFrame:
    """Aggregate shots for and against, conversion rate, corners and fouls per team and season."""
    shots_for, shots_against = (
        F.sum(sum(col(f"{name}_{suffix}") for name in SHOT_STATISTICS))
        for suffix in ("for", "against")
    )
    return (
        unpivot_team_sides(matches, [*SHOT_STATISTICS, "corners", "fouls"])
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            count("*").alias("played"),
            shots_for.alias("shots_for"),
            shots_against.alias("shots_against"),
            safe_divide(shots_for, shots_for + shots_against).alias("shot_share"),
            safe_divide(F.sum("goals_for"), shots_for).alias("conversion_rate"),
            avg("corners_for").alias("corners_per_match"),
            avg("fouls_for").alias("fouls_per_match"),
        )
    )


def season_summary(
    trends: DataFrame, performance: DataFrame, home_away: DataFrame
) -> DataFrame:
    """Summarise each league season: match and team counts, leader, best home and away teams, and win rate spread."""

    def top_team_by(measure: str) -> Column:
        return min_by("team", struct(-col(measure), "team"))

    leader = F.min(struct("standing", "team", "points"))
    standings_summary = performance.groupBy(*LEAGUE_SEASON).agg(
        count("*").alias("teams"),
        leader["team"].alias("leader"),
        leader["points"].alias("leader_points"),
        (F.max("win_rate") - F.min("win_rate")).alias("win_rate_spread"),
    )
    best_teams = home_away.groupBy(*LEAGUE_SEASON).agg(
        *(top_team_by(f"{s}_won").alias(f"best_{s}_team") for s in SIDES)
    )
    return (
        trends.join(standings_summary, list(LEAGUE_SEASON))
        .join(best_teams, list(LEAGUE_SEASON))
        .select(
            *LEAGUE_SEASON,
            "matches",
            "home_win_rate",
            "goals_per_match",
            "teams",
            "leader",
            "leader_points",
            "best_home_team",
            "best_away_team",
            "win_rate_spread",
        )
    )
