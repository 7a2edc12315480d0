"""Jobs that validate, ensemble and evaluate forecasts from third-party models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.operators import (
    calibration,
    evaluation,
    features,
    forecasts,
    odds,
    pricing,
    significance,
)
from touchline.plans.inputs import Inputs, Leagues
from touchline.session import materialize, resolve_output_dir
from touchline.sources.sinks import quarantine, write_table


def _load_predictions(inputs: Inputs) -> DataFrame:
    return forecasts.prematch_forecasts(
        inputs.table("forecasts"), inputs.usable_scores()
    )


def prematch_forecasts(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each model's latest valid forecast before kick-off. Invalid forecasts are quarantined."""
    inputs = Inputs(spark, tables_dir, leagues)
    invalid_df = forecasts.find_invalid_forecasts(inputs.table("forecasts"))
    quarantine(
        invalid_df,
        resolve_output_dir(spark, output_dir, "prematch_forecasts"),
        "forecasts",
    )
    return _load_predictions(inputs)


def ensemble_probabilities(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Combine the models' forecasts into one per match, using the analyst-defined weights."""
    inputs = Inputs(spark, tables_dir, leagues)
    return forecasts.ensemble_probabilities(
        _load_predictions(inputs), inputs.table("model_weights")
    )


def fit_ensemble_weights(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    before_season: str = "2023-2024",
) -> DataFrame:
    """Fit the ensemble weights on the seasons before ``before_season``."""
    inputs = Inputs(spark, tables_dir, leagues)
    return forecasts.fit_ensemble_weights(
        _load_predictions(inputs), inputs.table("model_weights"), before_season
    )


def calibrate_forecasts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    from_season: str = "2023-2024",
) -> DataFrame:
    """Calibrate each model's forecasts from ``from_season`` onwards, using curves fitted on earlier seasons."""
    output_dir = resolve_output_dir(spark, output_dir, "calibrate_forecasts")
    is_training = col("season") < from_season
    predictions = materialize(
        _load_predictions(Inputs(spark, tables_dir)).drop("forecast_id", "predicted")
    )
    curves = write_table(
        calibration.fit_calibration_curves(predictions.filter(is_training)),
        f"{output_dir}/curves",
    )
    return write_table(
        calibration.apply_calibration_curves(predictions.filter(~is_training), curves),
        f"{output_dir}/forecasts",
    )


def evaluate_predictions(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Compute each model's accuracy, precision and recall: overall, per league and per season."""
    return evaluation.evaluate_predictions(
        _load_predictions(Inputs(spark, tables_dir, leagues))
    )


def model_significance(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    level: float = significance.SIGNIFICANCE_LEVEL,
    trials: int = significance.TRIALS,
) -> DataFrame:
    """Run paired significance tests between models on the same matches, correcting for multiple comparisons."""
    return significance.compute_model_significance(
        _load_predictions(Inputs(spark, tables_dir, leagues)), level, trials
    )


def model_consistency(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Measure the stability of each model's accuracy across leagues and seasons, and find where it is lowest."""
    return evaluation.model_consistency(
        _load_predictions(Inputs(spark, tables_dir, leagues))
    )


def confidence_thresholds(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Compute precision-recall curves per model and outcome, and the threshold that best avoids losing bets."""
    return evaluation.confidence_thresholds(
        _load_predictions(Inputs(spark, tables_dir, leagues))
    )


def stress_slices(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Evaluate each model on difficult slices: close, lopsided, limited-history and early-season matches."""
    inputs = Inputs(spark, tables_dir, leagues)
    usable_matches = materialize(inputs.usable_scores())
    predictions = forecasts.prematch_forecasts(
        inputs.table("forecasts"), usable_matches
    )
    return evaluation.evaluate_stress_slices(
        predictions,
        pricing.kickoff_prices(usable_matches),
        features.match_experience(usable_matches),
    )


def benchmark_against_market(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Benchmark each model against the Elo prices and the market consensus on the same matches."""
    inputs = Inputs(spark, tables_dir, leagues)
    usable_matches = materialize(inputs.usable_scores())
    predictions = forecasts.prematch_forecasts(
        inputs.table("forecasts"), usable_matches
    )
    consensus = odds.compute_market_consensus(
        odds.get_closing_prices(inputs.table("odds_quotes"), usable_matches)
    )
    return evaluation.benchmark_against_market(
        predictions, pricing.kickoff_prices(usable_matches), consensus
    )
