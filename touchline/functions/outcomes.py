"""Match outcomes (home win, draw, away win) and forecast scoring metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, greatest, lit, log, when

OUTCOMES = ("H", "D", "A")
OUTCOME_NAMES = ("home", "draw", "away")
PROBABILITIES = ("p_home", "p_draw", "p_away")
FAIR_ODDS = ("odds_home", "odds_draw", "odds_away")
HOME_SCORES = (1.0, 0.5, 0.0)
WIN_POINTS, DRAW_POINTS = 3, 1
MIN_SCORED_PROBABILITY = 1e-15


def probability_columns(prefix: str = "") -> list[Column]:
    """Return the three probability columns in ``OUTCOMES`` order."""
    return [col(prefix + name) for name in PROBABILITIES]


def match_result(home_goals: Column, away_goals: Column) -> Column:
    """Return ``H`` for a home win, ``A`` for an away win and ``D`` otherwise."""
    return (
        when(home_goals > away_goals, "H")
        .when(home_goals < away_goals, "A")
        .otherwise("D")
    )


def league_points(goal_diff: Column) -> Column:
    """Return the league points a team earns for a match with this goal difference."""
    return (
        when(goal_diff > 0, WIN_POINTS).when(goal_diff == 0, DRAW_POINTS).otherwise(0)
    )


def select_by_outcome(outcome: Column, values: Sequence[Column | float]) -> Column:
    """Select the home, draw or away value for ``outcome``. Null for anything other than H, D or A."""
    home, draw, away = values
    return (
        when(outcome == "H", home).when(outcome == "D", draw).when(outcome == "A", away)
    )


def home_score(result: Column) -> Column:
    """Return 1 for a home win, 0 for an away win and 0.5 otherwise."""
    return when(result == "H", 1.0).when(result == "A", 0.0).otherwise(0.5)


def explode_outcomes() -> Column:
    """Explode each row into three, one per ``outcome``."""
    return explode(lit(list(OUTCOMES))).alias("outcome")


def most_likely_outcome(probabilities: Sequence[Column]) -> Column:
    """Return the outcome with the highest probability, preferring H, then D, on ties."""
    home, draw, away = probabilities
    return (
        when((home >= draw) & (home >= away), "H")
        .when(draw >= away, "D")
        .otherwise("A")
    )


def forecast_errors(probabilities: Sequence[Column], result: Column) -> list[Column]:
    """Return the predicted probabilities minus the one-hot encoded result."""
    return [
        p - (result == outcome).cast("double")
        for p, outcome in zip(probabilities, OUTCOMES)
    ]


def brier(probabilities: Sequence[Column], result: Column) -> Column:
    """Return the per-match Brier score, the sum of the three squared errors."""
    home, draw, away = forecast_errors(probabilities, result)
    return home * home + draw * draw + away * away


def log_loss(probabilities: Sequence[Column], result: Column) -> Column:
    """Return the per-match log loss, clipping zero and negative probabilities to keep it finite."""
    return -log(
        greatest(select_by_outcome(result, probabilities), lit(MIN_SCORED_PROBABILITY))
    )
