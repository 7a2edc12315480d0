"""External forecasts: validation, selection of each model's latest pre-match forecast, and ensembling."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    flatten,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from touchline.functions.numeric import round_for_comparison, is_finite
from touchline.functions.outcomes import (
    PROBABILITIES,
    most_likely_outcome,
    probability_columns,
)
from touchline.operators.blending import fit_blend
from touchline.operators.matches import MATCH_ID, join_to_matches
from touchline.operators.skew import skew_aware_join, sorted_aggregate
from touchline.session import materialize, create_literal_dataframe

SUM_TOLERANCE = 1e-6
_WEIGHTS_SCHEMA = "model_name string, train_matches bigint, model_brier double, fitted_weight double, blend_brier double"


def _invalid_reason() -> Column:
    """Return the reason a forecast fails validation, or null if it is valid."""
    home, draw, away = probability_columns()
    in_range = home.between(0, 1) & draw.between(0, 1) & away.between(0, 1)
    return (
        when(col("league").isNull() | col("match_id").isNull(), "missing_match")
        .when(col("issued_at").isNull(), "missing_issued_at")
        .when(~in_range.eqNullSafe(True), "not_a_probability")
        .when(F.abs(home + draw + away - 1) > SUM_TOLERANCE, "sum_is_not_one")
    )


def find_invalid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts that fail validation, with a ``reason`` column."""
    return forecasts.withColumn("reason", _invalid_reason()).filter(
        col("reason").isNotNull()
    )


def prematch_forecasts(forecasts: DataFrame, usable_matches: DataFrame) -> DataFrame:
    """Return the latest valid forecast issued strictly before kick-off for each model and usable match."""
    matches = usable_matches.select(*MATCH_ID, "season", "result", "kickoff_ts")
    keys = ["model_name", *MATCH_ID, "season", "result"]
    valid_forecasts = join_to_matches(
        forecasts.filter(_invalid_reason().isNull()), matches
    )
    prematch_forecasts = valid_forecasts.filter(col("issued_at") < col("kickoff_ts"))
    return (
        sorted_aggregate(
            prematch_forecasts,
            keys,
            F.max(struct("issued_at", "forecast_id", *PROBABILITIES)).alias("latest"),
        )
        .select(*keys, *(f"latest.{name}" for name in ("forecast_id", *PROBABILITIES)))
        .withColumn("predicted", most_likely_outcome(probability_columns()))
    )


def _join_model_weights(predictions: DataFrame, weights: DataFrame) -> DataFrame:
    """Join each model's ``weight`` to its predictions, keeping only models with a finite positive weight."""
    return skew_aware_join(
        predictions,
        weights.filter((col("weight") > 0) & is_finite(col("weight"))),
        ["model_name"],
    )


def ensemble_probabilities(predictions: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the weighted mean of the available forecasts and the most likely outcome for each match."""
    weighted_means = (
        (F.sum(col("weight") * col(name)) / F.sum("weight")).alias(name)
        for name in PROBABILITIES
    )
    return (
        _join_model_weights(predictions, weights)
        .groupBy(*MATCH_ID, "season", "result")
        .agg(count("*").alias("models"), *weighted_means)
        .withColumn(
            "predicted",
            most_likely_outcome(
                [round_for_comparison(p) for p in probability_columns()]
            ),
        )
    )


def fit_ensemble_weights(
    predictions: DataFrame, weights: DataFrame, before_season: str
) -> DataFrame:
    """Fit the blend of the weighted models that minimises the Brier score on seasons before ``before_season``.

    Training uses only matches forecast by every ensemble member. The result is empty if there are none.
    """
    spark = predictions.sparkSession
    train_predictions = _join_model_weights(
        predictions.filter(col("season") < before_season), weights
    )
    train_predictions = materialize(
        train_predictions.select("model_name", *MATCH_ID, "result", *PROBABILITIES)
    )
    members = materialize(train_predictions.select("model_name").distinct())
    sorted_forecasts = sort_array(
        collect_list(struct("model_name", array(*PROBABILITIES).alias("stated")))
    )
    forecasts_by_match = train_predictions.groupBy(*MATCH_ID, "result").agg(
        sorted_forecasts.alias("members")
    )
    blend = fit_blend(
        forecasts_by_match.filter(size("members") == members.count()),
        flatten("members.stated"),
    )
    if blend is None:
        return create_literal_dataframe(spark, [], _WEIGHTS_SCHEMA)
    names = members.toArrow().sort_by("model_name")["model_name"]
    columns = [
        names,
        [blend.matches] * len(names),
        blend.member_briers,
        blend.weights,
        [blend.brier] * len(names),
    ]
    return spark.createDataFrame(
        pa.table(columns, StructType.fromDDL(_WEIGHTS_SCHEMA).names)
    )
