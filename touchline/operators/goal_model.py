"""A Poisson model of the goals scored by each side, fitted per league.

A side's log mean is the league intercept (``level``), plus home advantage if at home, plus the team's attack,
minus the opponent's defence. The fit maximises the log-likelihood minus ``L2_PENALTY`` times the sum of all
squared strengths. Leagues within the group size limit are fitted in a single task with Newton's method. Larger
leagues use join-based accelerated gradient ascent. The job fails if a fit does not converge.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    get,
    greatest,
    inline,
    lit,
    log,
    sequence,
    split,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from touchline.functions.incidents import SIDES
from touchline.functions.outcomes import PROBABILITIES
from touchline.operators.matches import MATCH_ID, TEAMS
from touchline.operators.skew import transform_by_group_size, skew_aware_join
from touchline.session import save_step, scratch_steps

L2_PENALTY = 5.0
# Convergence threshold per gradient component. The L2 penalty limits each strength's error to a tenth of this.
GRADIENT_TOLERANCE = 2e-5
MAX_NEWTON_STEPS = 200
MAX_GRADIENT_STEPS = 5000
MEAN_GOALS_COLUMNS = tuple(f"{side}_mean_goals" for side in SIDES)
# A mean depends on up to four strengths, so each may take only a quarter of its own Newton step.
_STEP_SIZE = 0.25
_STRENGTH_KEY = ("league", "term")


def _strength_terms(side: str) -> Column:
    """Return the names of the strength terms in a side's log mean."""
    team, opponent = TEAMS if side == "home" else TEAMS[::-1]
    league_terms = ["level", "advantage"] if side == "home" else ["level"]
    return array(
        *map(lit, league_terms),
        concat(lit("attack:"), team),
        concat(lit("defence:"), opponent),
    )


def _term_sign() -> Column:
    return when(col("term").startswith("defence:"), -1.0).otherwise(1.0)


def fit_strengths(usable_matches: DataFrame) -> DataFrame:
    """Fit a strength ``value`` per league, ``kind`` and ``team``.

    ``kind`` is level, advantage, attack or defence. ``team`` is null for level and advantage.
    """
    sides = (
        struct(
            _strength_terms(side).alias("terms"), col(f"{side}_goals").alias("goals")
        )
        for side in SIDES
    )
    pairings = (
        usable_matches.select("league", inline(array(*sides)))
        .groupBy("league", "terms")
        .agg(count("*").alias("matches"), F.sum("goals").alias("goals"))
    )
    strengths = transform_by_group_size(
        pairings,
        ["league"],
        lambda df: df.groupBy("league").applyInArrow(
            _fit_in_task, "league string, term string, value double"
        ),
        _fit_with_joins,
    )
    term_parts = split("term", ":", 2)
    return strengths.select(
        "league", term_parts[0].alias("kind"), get(term_parts, 1).alias("team"), "value"
    )


def _fit_in_task(pairings: pa.Table) -> pa.Table:
    terms = pairings["terms"].combine_chunks()
    encoded_terms = terms.flatten().dictionary_encode()
    pairing_idx = terms.value_parent_indices().to_numpy()
    term_idx = encoded_terms.indices.to_numpy()
    term_names = encoded_terms.dictionary.to_pylist()
    sign = np.array(
        [-1.0 if name.startswith("defence:") else 1.0 for name in term_names]
    )
    match_counts = pairings["matches"].to_numpy()
    observed_goals = np.bincount(term_idx, pairings["goals"].to_numpy()[pairing_idx])
    league = pairings["league"][0]
    coefficients = np.zeros(len(term_names))

    def compute_log_means(strengths: np.ndarray) -> np.ndarray:
        return np.bincount(pairing_idx, (sign * strengths)[term_idx])

    def hessian_vector_product(means: np.ndarray, direction: np.ndarray) -> np.ndarray:
        return (
            sign
            * np.bincount(term_idx, (means * compute_log_means(direction))[pairing_idx])
            + 2 * L2_PENALTY * direction
        )

    for _ in range(MAX_NEWTON_STEPS):
        means = match_counts * np.exp(compute_log_means(coefficients))
        expected_goals = np.bincount(term_idx, means[pairing_idx])
        gradient = (
            sign * (observed_goals - expected_goals) - 2 * L2_PENALTY * coefficients
        )
        if _gradient_excess(gradient, observed_goals).max() <= 0:
            return pa.table(
                {
                    "league": pa.repeat(league, len(term_names)),
                    "term": term_names,
                    "value": coefficients,
                }
            )
        step = _conjugate_gradients(
            partial(hessian_vector_product, means),
            expected_goals + 2 * L2_PENALTY,
            gradient,
        )
        # The quadratic approximation is local, so damp the step to change each mean by at most a factor of e.
        coefficients += step / max(1, np.abs(compute_log_means(step)).max())
    raise ArithmeticError(
        f"The goal model of {league} did not settle in {MAX_NEWTON_STEPS} steps"
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system with Jacobi-preconditioned conjugate gradients.

    The solver is matrix-free, which avoids storing an entry for every pair of teams.
    """
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    initial_norm_sq = norm_sq = residual @ direction
    for _ in range(len(rhs)):
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        if norm_sq <= 1e-12 * initial_norm_sq:
            break
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution


def _fit_with_joins(pairings: DataFrame) -> DataFrame:
    pairing_terms = pairings.withColumn("term", explode("terms"))
    value, prev_iterate, gradient, next_iterate = map(
        col, ("value", "reached", "slope", "target")
    )
    state = (
        pairing_terms.select(*_STRENGTH_KEY)
        .distinct()
        .withColumns({"value": lit(0.0), "reached": lit(0.0)})
    )
    momentum_steps = 0
    with scratch_steps(pairings.sparkSession) as checkpoint:
        for _ in range(MAX_GRADIENT_STEPS):
            means = skew_aware_join(pairing_terms, state, _STRENGTH_KEY).groupBy(
                *pairings.columns
            )
            means = means.agg(
                (col("matches") * exp(F.sum(_term_sign() * value))).alias("expected")
            )
            totals = means.withColumn("term", explode("terms")).groupBy(*_STRENGTH_KEY)
            totals = totals.agg(
                F.sum("goals").alias("scored"), F.sum("expected").alias("expected")
            )
            state = checkpoint(
                state.join(totals, list(_STRENGTH_KEY))
                .withColumn(
                    "slope",
                    _term_sign() * (col("scored") - col("expected"))
                    - 2 * L2_PENALTY * value,
                )
                .withColumn(
                    "target",
                    value
                    + _STEP_SIZE
                    * gradient
                    / (greatest("scored", "expected") + 2 * L2_PENALTY),
                )
            )
            convergence_metrics = F.max(
                _gradient_excess(gradient, col("scored"))
            ), F.sum(gradient * (next_iterate - prev_iterate))
            max_excess, directional_derivative = state.agg(*convergence_metrics).first()
            if max_excess <= 0:
                return save_step(state.select(*_STRENGTH_KEY, value))
            momentum_steps = momentum_steps + 1 if directional_derivative > 0 else 0
            lookahead = _apply_momentum(next_iterate, prev_iterate, momentum_steps)
            state = state.select(
                *_STRENGTH_KEY, lookahead.alias("value"), next_iterate.alias("reached")
            )
    raise ArithmeticError(
        f"The goal model did not settle in {MAX_GRADIENT_STEPS} steps"
    )


def _gradient_excess(
    gradient: Column | np.ndarray, observed_goals: Column | np.ndarray
) -> Column | np.ndarray:
    """Return a positive value where the gradient magnitude exceeds ``GRADIENT_TOLERANCE`` plus summation round-off."""
    return gradient**2 - (GRADIENT_TOLERANCE + 1e-11 * observed_goals) ** 2


def _apply_momentum(
    next_iterate: Column | np.ndarray,
    prev_iterate: Column | np.ndarray,
    momentum_steps: int,
) -> Column | np.ndarray:
    return next_iterate + momentum_steps / (momentum_steps + 3) * (
        next_iterate - prev_iterate
    )


def score_probabilities(home_mean: Column, away_mean: Column) -> Column:
    """Return a struct with the home win, draw and away win probabilities for two Poisson goal counts.

    The sum extends twelve standard deviations past the larger mean; the remaining tail is below double precision.
    """
    fields = ("log_factorial", "home_below", "away_below", *PROBABILITIES)

    def accumulate_probabilities(acc: Column, goals: Column) -> Column:
        log_factorial = acc["log_factorial"] + log(greatest(goals, lit(1)))
        home_pmf, away_pmf = (
            exp(goals * log(mean) - mean - log_factorial)
            for mean in (home_mean, away_mean)
        )
        increments = (
            home_pmf,
            away_pmf,
            home_pmf * acc["away_below"],
            home_pmf * away_pmf,
            away_pmf * acc["home_below"],
        )
        sums = (
            (acc[name] + increment).alias(name)
            for name, increment in zip(fields[1:], increments)
        )
        return struct(log_factorial.alias(fields[0]), *sums)

    max_mean = greatest(home_mean, away_mean)
    goal_counts = sequence(lit(0), ceil(max_mean + 12 * sqrt(max_mean) + 12))
    return aggregate(
        goal_counts,
        struct(*(lit(0.0).alias(name) for name in fields)),
        accumulate_probabilities,
    )


def forecast_goals(fixtures: DataFrame, strengths: DataFrame) -> DataFrame:
    """Predict each side's mean goals and the three outcome probabilities per fixture.

    Fixtures missing a team or scheduled time are dropped. Unknown strengths default to 0.
    """
    sides = (
        struct(lit(side).alias("side"), _strength_terms(side).alias("terms"))
        for side in SIDES
    )
    fixture_terms = fixtures.dropna(subset=[*TEAMS, "scheduled_at"]).select(
        *MATCH_ID, inline(array(*sides))
    )
    term_values = strengths.select(
        "league", concat_ws(":", "kind", "team").alias("term"), "value"
    )
    log_means = (
        zeroifnull(F.sum(when(col("side") == side, _term_sign() * col("value"))))
        for side in SIDES
    )
    return (
        skew_aware_join(
            fixture_terms.withColumn("term", explode("terms")),
            term_values,
            _STRENGTH_KEY,
            "left",
        )
        .groupBy(*MATCH_ID)
        .agg(
            *(
                exp(log_mean).alias(name)
                for log_mean, name in zip(log_means, MEAN_GOALS_COLUMNS)
            )
        )
        .select(
            *MATCH_ID,
            *MEAN_GOALS_COLUMNS,
            inline(array(score_probabilities(*map(col, MEAN_GOALS_COLUMNS)))),
        )
        .select(*MATCH_ID, *MEAN_GOALS_COLUMNS, *PROBABILITIES)
    )
