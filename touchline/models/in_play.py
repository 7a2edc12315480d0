"""In-play model that predicts the final result from the current match state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, signum

from touchline.functions.numeric import share
from touchline.functions.outcomes import (
    OUTCOMES,
    PROBABILITIES,
    most_likely_outcome,
    probability_columns,
)
from touchline.models.ensemble import OutcomeModels, fit_models
from touchline.operators.skew import skew_aware_join

# Fraction of the match remaining, assuming five minutes of added time. The effects of team strength and pressure
# scale linearly with it, while the standard deviation of the remaining goals scales with its square root.
_TIME_LEFT_SQL = "((95 - minute_mark) / 95)"
IN_PLAY_INPUTS = {
    "time_left": _TIME_LEFT_SQL,
    "lead": f"goals_lead / sqrt({_TIME_LEFT_SQL})",
    "gap": f"abs(goals_lead) / sqrt({_TIME_LEFT_SQL})",
    "leader": "signum(goals_lead)",
    "level": f"int(goals_lead = 0) * ln({_TIME_LEFT_SQL})",
    "elo_gap": f"(home_elo - away_elo) * sqrt({_TIME_LEFT_SQL})",
    "shots": f"shots_on_target_lead * {_TIME_LEFT_SQL}",
    "corners": f"corners_lead * {_TIME_LEFT_SQL}",
}


def fit_in_play_model(training: DataFrame) -> OutcomeModels | None:
    """Fit a logistic regression on match states and Elo ratings, or return None if any outcome class is missing."""
    return fit_models(
        training, ["logistic"], {"logistic": {"regParam": 0.002}}, IN_PLAY_INPUTS
    )


def predict_by_leader(training: DataFrame, states: DataFrame) -> DataFrame:
    """Predict a baseline from training outcome rates by minute mark and leading side (uniform if unseen)."""
    keys = ["minute_mark", "leader"]
    leader = signum("goals_lead").cast("int")
    rate_aggs = (
        share(col("result") == outcome).alias(name)
        for outcome, name in zip(OUTCOMES, PROBABILITIES)
    )
    outcome_rates = training.withColumn("leader", leader).groupBy(*keys).agg(*rate_aggs)
    predictions = skew_aware_join(
        states.withColumn("leader", leader), outcome_rates, keys, "left"
    )
    predictions = predictions.fillna(1 / len(OUTCOMES), list(PROBABILITIES))
    return predictions.withColumn(
        "predicted", most_likely_outcome(probability_columns())
    )
