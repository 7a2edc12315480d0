"""Elo model parameters and formulas.

The rating formulas use plain arithmetic, so the same functions work on Spark columns and on
scalars and NumPy arrays inside a task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit, try_divide

from touchline.functions.outcomes import home_score

Rating = TypeVar("Rating", Column, float, np.ndarray)

# Rating difference at which a team's expected score is ten times its opponent's.
RATING_SCALE = 400.0
LOGISTIC_SLOPE = math.log(10) / RATING_SCALE


@dataclass(frozen=True)
class EloParams:
    """Parameters of the rating and pricing model."""

    initial_rating: float = 1500.0
    k_factor: float = 30.0
    home_advantage: float = 80.0
    regression: float = 0.2
    newcomer_factor: float = 0.85
    draw_constant: float = 0.28

    def __post_init__(self) -> None:
        for name in ("regression", "newcomer_factor", "draw_constant"):
            value = np.asarray(getattr(self, name))
            if not ((0 <= value) & (value <= 1)).all():
                raise ValueError(f"{name} must lie from 0 to 1, got {value}")


DEFAULT_ELO = EloParams()


def expected_score(
    home: Rating, away: Rating, home_advantage: float = DEFAULT_ELO.home_advantage
) -> Rating:
    """Return the home team's expected score, between 0 and 1."""
    return 1.0 / (1.0 + 10.0 ** ((away - home - home_advantage) / RATING_SCALE))


def rating_delta(
    home: Rating, away: Rating, score: Rating, params: EloParams = DEFAULT_ELO
) -> Rating:
    """Return the rating points transferred from the away team to the home team, given the home ``score``."""
    return params.k_factor * (score - expected_score(home, away, params.home_advantage))


def regress_to_mean(
    rating: Rating, league_mean: Rating, params: EloParams = DEFAULT_ELO
) -> Rating:
    """Regress a rating toward the league mean between seasons."""
    return rating - params.regression * (rating - league_mean)


def newcomer_rating(league_mean: Rating, params: EloParams = DEFAULT_ELO) -> Rating:
    """Return a new team's initial rating, adjusted to offset drift in the league mean."""
    return params.initial_rating - params.newcomer_factor * (
        league_mean - params.initial_rating
    )


def elo_update(
    home: Column, away: Column, result: Column, params: EloParams = DEFAULT_ELO
) -> dict[str, Column]:
    """Return the post-match rating columns ``home_elo_after`` and ``away_elo_after``."""
    delta = rating_delta(home, away, home_score(result), params)
    return {"home_elo_after": home + delta, "away_elo_after": away - delta}


def evenness(home: Column, away: Column) -> Column:
    """Return the draw probability multiplier: 1 for equal ratings, decaying toward 0 as the gap widens."""
    return exp(-F.abs(home - away) / RATING_SCALE)


def outcome_probabilities(
    home: Column, away: Column, params: EloParams = DEFAULT_ELO
) -> list[Column]:
    """Return home, draw and away probabilities. They sum to 1 but can be negative for extreme rating gaps."""
    draw = params.draw_constant * evenness(home, away)
    home_win = expected_score(home, away, params.home_advantage) - draw / 2
    return [home_win, draw, 1.0 - home_win - draw]


def fair_odds(probability: Column) -> Column:
    """Return decimal odds without a margin, or null for a zero probability."""
    return try_divide(lit(1.0), probability)
