"""Schedule-adjusted ratings, solved for a whole season at once and independent of match order.

The ratings are the fixed point ``rating = initial + k * sum(score - expectation)``, which is the
minimum of a strongly convex function. It is found by accelerated gradient descent, with each team's
step scaled by a bound on its curvature. The maximum absolute residual bounds the error of every
rating, so it is used as the convergence criterion.
"""

from __future__ import annotations

import math
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, stack

from touchline.functions.elo import (
    DEFAULT_ELO,
    LOGISTIC_SLOPE,
    EloParams,
    expected_score,
)
from touchline.functions.incidents import SIDES
from touchline.functions.outcomes import home_score
from touchline.operators.matches import LEAGUE_SEASON, TEAMS
from touchline.operators.skew import transform_by_group_size, skew_aware_join
from touchline.session import save_step

TOLERANCE = 1e-6
_TEAM_KEY = (*LEAGUE_SEASON, "team")
_SCHEMA = "league string, season string, team string, played bigint, rating double"

Count = TypeVar("Count", Column, int, np.ndarray)


def compute_schedule_adjusted_ratings(
    usable_matches: DataFrame, params: EloParams = DEFAULT_ELO
) -> DataFrame:
    """Return matches ``played`` and an opponent-adjusted ``rating`` per league, season and team."""
    pairings = usable_matches.groupBy(*LEAGUE_SEASON, *TEAMS).agg(
        count("*").alias("meetings"), F.sum(home_score(col("result"))).alias("scored")
    )

    def solve_with_arrow(df: DataFrame) -> DataFrame:
        return df.groupBy(*LEAGUE_SEASON).applyInArrow(
            lambda season: _solve_one_season(season, params), _SCHEMA
        )

    return transform_by_group_size(
        pairings,
        LEAGUE_SEASON,
        solve_with_arrow,
        lambda df: _solve_with_joins(df, params),
    )


def _curvature(played: Count, params: EloParams) -> Count:
    return 1.0 + played * (params.k_factor * LOGISTIC_SLOPE / 2)


def _compute_solver_settings(
    max_played: int, params: EloParams
) -> tuple[float, int, float]:
    """Return the momentum, an iteration limit sufficient for convergence, and the residual tolerance."""
    sqrt_curvature = math.sqrt(_curvature(max_played, params))
    rounding_error = 1e-14 * params.k_factor * max_played
    return (
        (sqrt_curvature - 1) / (sqrt_curvature + 1),
        math.ceil(100 * sqrt_curvature),
        TOLERANCE + rounding_error,
    )


def _solve_one_season(pairings: pa.Table, params: EloParams) -> pa.Table:
    encoded_teams = pa.concat_arrays(
        [pairings[name].combine_chunks() for name in TEAMS]
    ).dictionary_encode()
    teams = encoded_teams.dictionary.cast(pa.string())
    team_idx = encoded_teams.indices.to_numpy()
    home_idx, away_idx = np.split(team_idx, 2)
    meetings = pairings["meetings"].to_numpy()
    home_scores = pairings["scored"].to_numpy()
    played = np.bincount(team_idx, np.tile(meetings, 2)).astype(np.int64)

    momentum, max_iterations, tolerance = _compute_solver_settings(played.max(), params)
    rating = prev_iterate = np.full(len(teams), float(params.initial_rating))
    for _ in range(max_iterations):
        score_error = home_scores - meetings * expected_score(
            rating[home_idx], rating[away_idx], params.home_advantage
        )
        team_error = np.bincount(team_idx, np.concatenate([score_error, -score_error]))
        residual = params.initial_rating + params.k_factor * team_error - rating
        if np.abs(residual).max() <= tolerance:
            keys = {
                name: pa.repeat(pairings[name][0].as_py(), len(teams))
                for name in LEAGUE_SEASON
            }
            return pa.table({**keys, "team": teams, "played": played, "rating": rating})
        next_iterate = rating + residual / _curvature(played, params)
        rating = next_iterate + momentum * (next_iterate - prev_iterate)
        prev_iterate = next_iterate
    raise ArithmeticError("Season ratings did not converge")


def _solve_with_joins(pairings: DataFrame, params: EloParams) -> DataFrame:
    pairings = save_step(pairings)
    initial_rating = lit(float(params.initial_rating))
    team_meetings = pairings.select(
        *LEAGUE_SEASON, explode(array(*TEAMS)).alias("team"), "meetings"
    )
    teams = team_meetings.groupBy(*_TEAM_KEY).agg(F.sum("meetings").alias("played"))
    teams = save_step(
        teams.withColumns({"rating": initial_rating, "settled": initial_rating})
    )

    momentum, max_iterations, tolerance = _compute_solver_settings(
        teams.agg(F.max("played")).first()[0], params
    )
    next_iterate = col("rating") + col("residual") / _curvature(col("played"), params)
    column_updates = {
        "tried": col("rating"),
        "rating": next_iterate + momentum * (next_iterate - col("settled")),
        "settled": next_iterate,
    }
    for _ in range(max_iterations):
        residual = initial_rating + params.k_factor * col("earned") - col("rating")
        joined = teams.join(
            _sum_residuals(pairings, teams, params), list(_TEAM_KEY)
        ).withColumn("residual", residual)
        teams = save_step(joined.withColumns(column_updates).drop("earned"))
        if teams.agg(F.max(F.abs("residual"))).first()[0] <= tolerance:
            return teams.select(*_TEAM_KEY, "played", col("tried").alias("rating"))
    raise ArithmeticError("Season ratings did not converge")


def _sum_residuals(
    pairings: DataFrame, teams: DataFrame, params: EloParams
) -> DataFrame:
    """Sum each team's actual minus expected score under the current ratings."""
    for side in SIDES:
        ratings = teams.select(
            *LEAGUE_SEASON, col("team").alias(f"{side}_team"), col("rating").alias(side)
        )
        pairings = skew_aware_join(pairings, ratings, [*LEAGUE_SEASON, f"{side}_team"])
    error = col("scored") - col("meetings") * expected_score(
        col("home"), col("away"), params.home_advantage
    )
    team_errors = stack(lit(2), "home_team", error, "away_team", -error).alias(
        "team", "earned"
    )
    return (
        pairings.select(*LEAGUE_SEASON, team_errors)
        .groupBy(*_TEAM_KEY)
        .agg(F.sum("earned").alias("earned"))
    )
