"""Operations on a ratings table, which has one ``rating`` per ``league`` and ``team``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    posexplode,
    struct,
    when,
)

from touchline.functions.elo import (
    DEFAULT_ELO,
    EloParams,
    newcomer_rating,
    regress_to_mean,
)
from touchline.functions.numeric import is_finite
from touchline.operators.matches import LEAGUE_TEAM, TEAMS
from touchline.operators.ordered import build_ordered_groups
from touchline.operators.skew import skew_aware_join

_NEGLIGIBLE = 1e-100


def filter_finite_ratings(ratings: DataFrame) -> DataFrame:
    """Return the teams with a finite rating. All others are treated as unrated."""
    return ratings.filter(is_finite(col("rating"))).select(*LEAGUE_TEAM, "rating")


def compute_league_mean_rating(
    ratings: DataFrame,
    leagues: DataFrame | None = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Return the rated team count and mean rating for each league in ``ratings`` or ``leagues``.

    The mean defaults to the initial rating for leagues with no rated teams.
    """
    league_ratings = ratings.select(
        "league", when(is_finite(col("rating")), col("rating")).alias("rating")
    )
    if leagues is not None:
        league_ratings = league_ratings.unionByName(
            leagues.select("league"), allowMissingColumns=True
        )
    return league_ratings.groupBy("league").agg(
        count("rating").alias("rated_teams"),
        coalesce(avg("rating"), lit(float(params.initial_rating))).alias("mean_rating"),
    )


def apply_season_regression(
    ratings: DataFrame, params: EloParams = DEFAULT_ELO
) -> DataFrame:
    """Regress ratings to the mean for a new season, adding ``league_mean`` and ``regressed_rating``."""
    finite_ratings = filter_finite_ratings(ratings)
    league_means = finite_ratings.groupBy("league").agg(
        avg("rating").alias("league_mean")
    )
    return skew_aware_join(finite_ratings, league_means, ["league"]).withColumn(
        "regressed_rating", regress_to_mean(col("rating"), col("league_mean"), params)
    )


def get_first_appearances(matches: DataFrame, order_column: str) -> DataFrame:
    """Return each team's first appearance per league as ``arrival``, by ``order_column``, then home before away."""
    sides = matches.select(
        "league",
        col(order_column).alias("position"),
        posexplode(array(*TEAMS)).alias("turn", "team"),
    )
    appearances = sides.filter(col("team").isNotNull())
    return appearances.groupBy(*LEAGUE_TEAM).agg(
        F.min(struct("position", "turn")).alias("arrival")
    )


def seed_rating(
    ratings: DataFrame, fixtures: DataFrame, params: EloParams = DEFAULT_ELO
) -> DataFrame:
    """Assign a starting rating to each unrated team in ``fixtures``, in match id order."""
    return seed_unrated_teams(
        filter_finite_ratings(ratings),
        get_first_appearances(fixtures, "match_id"),
        params,
    )


def seed_unrated_teams(
    ratings: DataFrame,
    first_appearances: DataFrame,
    params: EloParams,
    drifts: DataFrame | None = None,
) -> DataFrame:
    """Seed each unrated team in ``first_appearances`` from the league mean just before it joins.

    Each seed depends on the earlier ones, but the recurrence reduces to a cumulative product. Define a
    league's surplus as the sum of ``rating - initial_rating``: adding a new team to n existing teams
    multiplies the surplus by ``1 - newcomer_factor / n``. ``drifts`` (``league``, ``arrival``, ``drift``)
    holds other changes to the surplus, applied in the same order.
    """
    events = first_appearances.join(ratings, list(LEAGUE_TEAM), "anti").withColumn(
        "drift", lit(0.0)
    )
    if drifts is not None:
        events = events.unionByName(drifts, allowMissingColumns=True)
    opening_totals = ratings.groupBy("league").agg(
        count("*").alias("known_teams"),
        F.sum(col("rating") - params.initial_rating).alias("known_surplus"),
    )
    events = skew_aware_join(events, opening_totals, ["league"], "left").fillna(
        0, ["known_teams", "known_surplus"]
    )

    is_new_team = col("team").isNotNull()
    team_count = col("known_teams") + col("joined")
    factor = when(
        is_new_team & (team_count > 0), 1 - params.newcomer_factor / team_count
    ).otherwise(1.0)
    running_totals = (
        build_ordered_groups(events, ["league"], ["arrival"])
        .running({"joined": is_new_team.cast("int")}, include_current=False)
        .running(
            {"log_product": log(greatest(factor, lit(_NEGLIGIBLE)))},
            include_current=False,
        )
        .running({"drifted": col("drift") / exp("log_product")}, include_current=False)
        .rows()
    )
    surplus = exp("log_product") * (col("known_surplus") + col("drifted"))
    mean_before = params.initial_rating + surplus / greatest(team_count, lit(1))
    return running_totals.filter(is_new_team).select(
        *LEAGUE_TEAM,
        (col("joined") + 1).alias("join_no"),
        mean_before.alias("mean_before"),
        newcomer_rating(mean_before, params).alias("rating"),
    )
