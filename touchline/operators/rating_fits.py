"""Fit the Elo model parameters to each league's results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

import numpy as np
import pandas as pd
from numpy.polynomial import chebyshev
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    pandas_udf,
    row_number,
)

from touchline.functions.elo import DEFAULT_ELO, evenness, expected_score
from touchline.functions.numeric import round_for_comparison, safe_divide
from touchline.functions.outcomes import home_score
from touchline.operators.ratings import score_candidates

MAX_HOME_ADVANTAGE = 400.0
_CURVE_POINTS = 32
_BISECTIONS = 60


def sweep_rating_parameters(
    usable_matches: DataFrame,
    k_factors: Sequence[int] = (10, 20, 30, 40),
    home_advantages: Sequence[int] = (0, 40, 80, 120),
    regression_pcts: Sequence[int] = (0, 20, 40),
) -> DataFrame:
    """Grid search the Elo parameters by Brier score; ``is_best`` flags each league's lowest score."""
    param_names = ("k_factor", "home_advantage", "regression_pct")
    grid = list(product(k_factors, home_advantages, regression_pcts))
    candidates = [
        replace(DEFAULT_ELO, k_factor=k, home_advantage=advantage, regression=pct / 100)
        for k, advantage, pct in grid
    ]
    param_columns = (
        get(lit(list(values)), col("candidate").cast("int")) for values in zip(*grid)
    )
    scores = score_candidates(usable_matches, candidates).withColumns(
        dict(zip(param_names, param_columns))
    )
    rank = row_number().over(
        Window.partitionBy("league").orderBy(
            round_for_comparison(col("brier")), *param_names
        )
    )
    return scores.select(
        "league", *param_names, "matches", "brier", (rank == 1).alias("is_best")
    )


def fit_pricing_constants(rated: DataFrame) -> DataFrame:
    """Calibrate each league's home advantage and draw constant to its observed results.

    A direct search for the home advantage would scan all matches on every iteration. The mean expected
    score is smooth enough in the advantage that interpolating at 32 Chebyshev points is accurate to
    machine precision, so one aggregation samples the curve and the search runs on the interpolant.
    """
    home_elo = col("home_elo")
    away_elo = col("away_elo")
    result = col("result")
    advantages = MAX_HOME_ADVANTAGE * chebyshev.chebpts1(_CURVE_POINTS)
    mean_errors = (
        avg(expected_score(home_elo, away_elo, float(advantage)) - col("score"))
        for advantage in advantages
    )
    league_stats = (
        rated.withColumn("score", home_score(result))
        .groupBy("league")
        .agg(
            count("*").alias("matches"),
            array(*mean_errors).alias("curve"),
            safe_divide(
                count_if(result == "D"), F.sum(evenness(home_elo, away_elo))
            ).alias("draw_constant"),
        )
    )
    advantage = MAX_HOME_ADVANTAGE * pandas_udf(_find_monotonic_roots, "double")(
        "curve"
    )
    return league_stats.select(
        "league", "matches", advantage.alias("home_advantage"), "draw_constant"
    )


def _find_monotonic_roots(curves: pd.Series) -> pd.Series:
    """Bisect [-1, 1] to find where each increasing curve, sampled at the Chebyshev points, is closest to zero."""
    samples = np.stack(curves.to_list(), axis=1)
    coefficients = chebyshev.chebfit(
        chebyshev.chebpts1(_CURVE_POINTS), samples, _CURVE_POINTS - 1
    )
    low = np.full(len(curves), -1.0)
    high = np.full(len(curves), 1.0)
    for _ in range(_BISECTIONS):
        midpoint = (low + high) / 2
        is_negative = chebyshev.chebval(midpoint, coefficients, tensor=False) < 0
        low = np.where(is_negative, midpoint, low)
        high = np.where(is_negative, high, midpoint)
    return pd.Series((low + high) / 2)
