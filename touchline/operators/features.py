"""Pre-match features, computed only from earlier matches in kick-off order.

All operators take usable matches, which are uniquely keyed by league and match id.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    datediff,
    desc,
    greatest,
    least,
    lit,
    row_number,
    stack,
    stddev_pop,
    when,
)

from touchline.functions.elo import DEFAULT_ELO, EloParams
from touchline.functions.incidents import SIDES, STATISTIC_STEMS
from touchline.functions.outcomes import home_score
from touchline.operators.matches import (
    KICKOFF_ORDER,
    LEAGUE_TEAM,
    MATCH_ID,
    TEAMS,
    unpivot_team_sides,
)
from touchline.operators.ordered import build_ordered_groups
from touchline.operators.ratings import with_elo_ratings
from touchline.operators.skew import repartition_by_row_count, skew_aware_join
from touchline.session import materialize

FORM_MATCHES = 5
CONGESTION_PERIOD = timedelta(days=14)
FORM_METRICS = ("form_matches", "form_points", "form_goal_diff")
TEAM_FEATURES = ("elo", *FORM_METRICS, *(f"avg_{name}" for name in STATISTIC_STEMS))
FEATURES = tuple(f"{side}_{name}" for name in TEAM_FEATURES for side in SIDES)
TEAM_CONTEXT = ("avg_possession", "avg_injuries", "rest_days", "matches_14d")
CONTEXT_FEATURES = (
    *(f"{side}_{name}" for name in TEAM_CONTEXT for side in SIDES),
    "h2h_meetings",
    "h2h_goal_diff",
)

_SIDE_KEY = (*MATCH_ID, "side", "team")
_MIN_FEATURE_RANGE = 1e-9
# A side row with all its features uses about as much memory as this many narrow rows.
_SIDE_COST = 10


def _form_aggregates(statistics: Iterable[str] = ()) -> dict[str, Column]:
    """Build the aggregate expressions for a team's form window."""
    return {
        "form_matches": F.count("points"),
        "form_points": F.sum("points"),
        "form_goal_diff": F.sum("goal_diff"),
        **{f"avg_{name}": avg(f"{name}_for") for name in statistics},
    }


def _with_form(
    sides: DataFrame,
    window_size: int,
    statistics: Iterable[str] = (),
    max_group_size: int | None = None,
    weighted_row_count: int = 0,
) -> DataFrame:
    windowed = (
        build_ordered_groups(sides, LEAGUE_TEAM, KICKOFF_ORDER, max_group_size)
        .bounded(weighted_row_count)
        .trailing(window_size, _form_aggregates(statistics))
    )
    return windowed.rows().fillna(0, list(FORM_METRICS))


def team_form(usable_matches: DataFrame, window_size: int = FORM_MATCHES) -> DataFrame:
    """Compute points and goal difference over the team's previous ``window_size`` matches, per match and side."""
    sides = unpivot_team_sides(usable_matches).select(
        *_SIDE_KEY, "kickoff_ts", "points", "goal_diff"
    )
    return _with_form(sides, window_size).select(
        *_SIDE_KEY, "kickoff_ts", *FORM_METRICS
    )


def prematch_features(
    usable_matches: DataFrame,
    window_size: int = FORM_MATCHES,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Build the model input: each match's ``result`` and the 30 ``FEATURES``. Means are null without history."""
    group_keys = [*MATCH_ID, "season", "kickoff_ts", "result"]
    # One count bounds group size for both the Elo replay and the form window: no team has more matches than its league.
    usable_matches = materialize(usable_matches)
    size_stats = (
        usable_matches.groupBy("league")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    max_group_size, n_matches = (count or 0 for count in size_stats)
    sides = unpivot_team_sides(
        with_elo_ratings(usable_matches, params, KICKOFF_ORDER, max_group_size),
        [*STATISTIC_STEMS, "elo"],
    ).select(
        *group_keys,
        "side",
        "team",
        "points",
        "goal_diff",
        col("elo_for").alias("elo"),
        *(f"{s}_for" for s in STATISTIC_STEMS),
    )
    weighted_row_count = n_matches * len(SIDES) * _SIDE_COST
    sides_with_form = _with_form(
        sides, window_size, STATISTIC_STEMS, max_group_size, weighted_row_count
    )
    return (
        repartition_by_row_count(sides_with_form, MATCH_ID, weighted_row_count)
        .groupBy(*group_keys)
        .agg(*_pivot_sides(TEAM_FEATURES))
    )


def _pivot_sides(names: Iterable[str]) -> list[Column]:
    """Build aggregates that pivot a match's two side rows into home and away columns."""
    return [
        F.max(when(col("side") == side, col(name))).alias(f"{side}_{name}")
        for name in names
        for side in SIDES
    ]


def context_features(
    usable_matches: DataFrame, possession: DataFrame, window_size: int = FORM_MATCHES
) -> DataFrame:
    """Compute the ten ``CONTEXT_FEATURES`` per match: recent possession and injuries, rest and head-to-head record.

    ``possession`` contains each match's ``home_possession`` and both sides' injuries.
    """
    match_stats = usable_matches.join(possession, list(MATCH_ID)).withColumn(
        "away_possession", 1 - col("home_possession")
    )
    statistics = ("possession", "injuries")
    sides = unpivot_team_sides(match_stats, statistics).select(
        *_SIDE_KEY, "kickoff_ts", *(f"{name}_for" for name in statistics)
    )
    means = {f"avg_{name}": avg(f"{name}_for") for name in statistics}
    rolling_means = (
        build_ordered_groups(sides, LEAGUE_TEAM, KICKOFF_ORDER)
        .trailing(window_size, means)
        .rows()
    )
    team_context = rolling_means.unionByName(
        schedule_context(usable_matches), allowMissingColumns=True
    )
    h2h = head_to_head(usable_matches).selectExpr(
        *MATCH_ID, "meetings AS h2h_meetings", "goal_diff AS h2h_goal_diff"
    )
    return (
        team_context.groupBy(*MATCH_ID)
        .agg(*_pivot_sides(TEAM_CONTEXT))
        .join(h2h, list(MATCH_ID))
    )


def fixture_features(
    priced_fixtures: DataFrame,
    usable_matches: DataFrame,
    window_size: int = FORM_MATCHES,
) -> DataFrame:
    """Compute the 30 ``FEATURES`` for upcoming fixtures from each team's last ``window_size`` matches."""
    # Spark also applies the row_number limit before the shuffle, so teams with many matches stay cheap to process.
    recency_rank = row_number().over(
        Window.partitionBy(*LEAGUE_TEAM).orderBy(*map(desc, KICKOFF_ORDER))
    )
    recent_matches = (
        unpivot_team_sides(usable_matches, list(STATISTIC_STEMS))
        .withColumn("recency", recency_rank)
        .filter(col("recency") <= window_size)
    )
    aggregates = _form_aggregates(STATISTIC_STEMS)
    form = recent_matches.groupBy(*LEAGUE_TEAM).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    features = priced_fixtures
    for side in SIDES:
        side_form = form.select(
            "league",
            *(col(name).alias(f"{side}_{name}") for name in ("team", *aggregates)),
        )
        features = skew_aware_join(
            features, side_form, ["league", f"{side}_team"], "left"
        )
    return features.select(*MATCH_ID, *FEATURES).fillna(
        0, [f"{s}_{name}" for name in FORM_METRICS for s in SIDES]
    )


def schedule_context(usable_matches: DataFrame) -> DataFrame:
    """Compute rest days, matches in the last 14 days and season-to-date totals, per match and side.

    Each match emits a +1 event at kick-off and a -1 event 14 days later, which turns the
    sliding time window into a running sum.
    """
    kickoff = col("kickoff_ts")
    expiry = kickoff + lit(CONGESTION_PERIOD)
    count_deltas = stack(lit(2), kickoff, lit(1), expiry, lit(-1)).alias(
        "moment", "change"
    )
    events = unpivot_team_sides(usable_matches).select(
        *_SIDE_KEY, "season", "points", count_deltas
    )

    is_kickoff = col("change") == 1
    season_sums = {
        "season_played": is_kickoff.cast("int"),
        "season_points": when(is_kickoff, col("points")),
    }
    context = (
        build_ordered_groups(
            events, LEAGUE_TEAM, ["moment", desc("change"), "match_id"]
        )
        .running(
            {"matches_14d": col("change")},
            {"previous": when(is_kickoff, col("moment"))},
            include_current=False,
        )
        .running(season_sums, include_current=False, within=["season"])
        .rows()
    )
    rest_days = datediff(col("moment").cast("date"), col("previous").cast("date"))
    return context.filter(is_kickoff).select(
        *_SIDE_KEY, rest_days.alias("rest_days"), "matches_14d", *season_sums
    )


def match_experience(usable_matches: DataFrame) -> DataFrame:
    """Return the lower of the two teams' prior match counts per match: all-time ``played`` and ``season_played``."""
    sides = unpivot_team_sides(usable_matches).select(
        *_SIDE_KEY, "season", "kickoff_ts"
    )
    prior_counts = (
        build_ordered_groups(sides, LEAGUE_TEAM, KICKOFF_ORDER)
        .running({"played": lit(1)}, include_current=False)
        .running({"season_played": lit(1)}, include_current=False, within=["season"])
        .rows()
    )
    return prior_counts.groupBy(*MATCH_ID).agg(
        *(F.min(name).alias(name) for name in ("played", "season_played"))
    )


def head_to_head(usable_matches: DataFrame) -> DataFrame:
    """Compute the head-to-head record before each match, from the home team's perspective."""
    first_team_is_home = col("home_team") < col("away_team")
    home_margin = col("home_goals") - col("away_goals")
    meetings = usable_matches.select(
        *MATCH_ID,
        "kickoff_ts",
        least(*TEAMS).alias("first"),
        greatest(*TEAMS).alias("second"),
        first_team_is_home.alias("first_hosts"),
        when(first_team_is_home, home_margin).otherwise(-home_margin).alias("margin"),
    )
    margin = col("margin")
    sums = {
        "meetings": lit(1),
        "first_wins": (margin > 0).cast("int"),
        "draws": (margin == 0).cast("int"),
        "second_wins": (margin < 0).cast("int"),
        "first_margin": margin,
    }
    by_team_pair = build_ordered_groups(
        meetings, ["league", "first", "second"], KICKOFF_ORDER
    )
    prior_totals = by_team_pair.running(
        sums, {"last_meeting_ts": col("kickoff_ts")}, include_current=False
    ).rows()

    def select_home_value(first_value: Column, second_value: Column) -> Column:
        return when(col("first_hosts"), first_value).otherwise(second_value)

    return prior_totals.select(
        *MATCH_ID,
        "meetings",
        select_home_value(col("first_wins"), col("second_wins")).alias("wins"),
        "draws",
        select_home_value(col("second_wins"), col("first_wins")).alias("losses"),
        select_home_value(col("first_margin"), -col("first_margin")).alias("goal_diff"),
        "last_meeting_ts",
    )


def feature_correlations(features: DataFrame) -> DataFrame:
    """Compute each feature's mean and Pearson correlation with the home side's score, per league."""
    wide_features = features.select(
        "league", home_score(col("result")).alias("score"), *FEATURES
    )
    has_variance = [
        F.max(name) - F.min(name) >= _MIN_FEATURE_RANGE for name in ("value", "score")
    ]
    correlation = covar_pop("value", "score") / (
        stddev_pop("value") * stddev_pop("score")
    )
    return (
        wide_features.unpivot(["league", "score"], None, "feature_name", "value")
        .withColumn("score", when(col("value").isNotNull(), col("score")))
        .groupBy("league", "feature_name")
        .agg(
            F.count("value").alias("n"),
            avg("value").alias("mean_value"),
            when(has_variance[0] & has_variance[1], correlation).alias("correlation"),
        )
    )
