"""Jobs that build features, and train, validate and apply the outcome models.

A job that needs a fitted model returns no rows when an outcome class is missing from the training set.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchline.functions.betting import BET_RULES, SAFE_BET_THRESHOLD
from touchline.functions.outcomes import PROBABILITIES
from touchline.models import in_play, robustness, validation
from touchline.models.classifiers import MATCH_INPUTS
from touchline.models.ensemble import (
    ENSEMBLE,
    HOLDOUT_START,
    OutcomeModels,
    fit_ensemble,
    fit_models,
    split_holdout,
)
from touchline.operators import (
    backtest,
    bets,
    drift,
    evaluation,
    features,
    goal_threat,
    in_match,
    pricing,
)
from touchline.operators.matches import LEAGUE_SEASON, MATCH_ID
from touchline.operators.significance import compute_model_significance
from touchline.plans.inputs import Inputs, Leagues
from touchline.session import (
    materialize,
    resolve_output_dir,
    run_concurrently,
    create_literal_dataframe,
)
from touchline.sources.sinks import write_table

_FORECAST_SCHEMA = "p_home double, p_draw double, p_away double, predicted string"
_MATCH_SCHEMA = "league string, match_id bigint, season string, result string"
_FIXTURE_SCHEMA = "league string, match_id bigint, home_elo double, away_elo double, home_form_points bigint, away_form_points bigint"
_SCORES_SCHEMA = "matches bigint, accuracy double, brier double"
_DEGRADATION_SCHEMA = "brier_increase double, accuracy_drop double"


def _build_feature_table(usable_matches: DataFrame) -> DataFrame:
    return materialize(features.prematch_features(usable_matches))


def _load_or_train_ensemble(
    spark: SparkSession, model_dir: str | None, table: DataFrame
) -> OutcomeModels | None:
    """Load the ensemble from ``model_dir``. If unset, first train it on ``table`` and save it to a new directory."""
    if model_dir is None:
        ensemble = fit_ensemble(table)
        if ensemble is None:
            return None
        model_dir = resolve_output_dir(spark, None, "ensemble")
        ensemble.save(spark, model_dir)
    return OutcomeModels.load(spark, model_dir)


def prematch_features(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the feature table: both teams' ratings, form and recent averages, all known before kick-off."""
    features_df = features.prematch_features(
        Inputs(spark, tables_dir, leagues).usable()
    )
    return write_table(
        features_df,
        f"{resolve_output_dir(spark, output_dir, 'prematch_features')}/features",
    )


def feature_correlations(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Compute the correlation of each pre-match feature with the result, per league."""
    return features.feature_correlations(
        features.prematch_features(Inputs(spark, tables_dir, leagues).usable())
    )


def feature_drift(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    holdout_start: str = HOLDOUT_START,
) -> DataFrame:
    """Measure each feature's drift per holdout season, relative to the same league's training data."""
    features_df = _build_feature_table(Inputs(spark, tables_dir, leagues).usable())
    return drift.feature_drift(*split_holdout(features_df, holdout_start))


def outcome_model(
    spark: SparkSession,
    tables_dir: str,
    kind: str = "logistic",
    holdout_start: str = HOLDOUT_START,
) -> DataFrame:
    """Fit one model type on the matches before ``holdout_start`` and predict all later ones."""
    train_df, holdout_df = split_holdout(
        _build_feature_table(Inputs(spark, tables_dir).usable()), holdout_start
    )
    model = fit_models(train_df, [kind])
    empty_df = create_literal_dataframe(
        spark, [], f"{_MATCH_SCHEMA}, {_FORECAST_SCHEMA}"
    )
    return (
        empty_df
        if model is None
        else model.predict(holdout_df, [kind]).select(*empty_df.columns)
    )


def outcome_model_logistic(
    spark: SparkSession, tables_dir: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Predict the held-out matches with logistic regression."""
    return outcome_model(spark, tables_dir, "logistic", holdout_start)


def outcome_model_forest(
    spark: SparkSession, tables_dir: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Predict the held-out matches with a random forest."""
    return outcome_model(spark, tables_dir, "forest", holdout_start)


def outcome_model_boosted(
    spark: SparkSession, tables_dir: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Predict the held-out matches with gradient-boosted trees."""
    return outcome_model(spark, tables_dir, "boosted", holdout_start)


def outcome_model_neural(
    spark: SparkSession, tables_dir: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Predict the held-out matches with a neural network."""
    return outcome_model(spark, tables_dir, "neural", holdout_start)


def cross_validate(
    spark: SparkSession, tables_dir: str, kind: str = "logistic"
) -> DataFrame:
    """Run walk-forward validation for one model type: test on each season after training on the earlier ones."""
    return validation.cross_validate(
        _build_feature_table(Inputs(spark, tables_dir).usable()), kind
    )


def tune_outcome_models(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    holdout_start: str = HOLDOUT_START,
) -> DataFrame:
    """Tune each model type's hyperparameters on all walk-forward folds before the holdout, and save the scores.

    Pass the output directory to ``train_ensemble`` as ``tuning_dir`` to train with the best hyperparameters.
    """
    train_df, _ = split_holdout(
        _build_feature_table(Inputs(spark, tables_dir).usable()), holdout_start
    )
    return write_table(
        validation.tune_hyperparameters(train_df),
        f"{resolve_output_dir(spark, output_dir, 'tuning')}/tuning",
    )


def train_ensemble(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    holdout_start: str = HOLDOUT_START,
    tuning_dir: str | None = None,
) -> DataFrame:
    """Train and save an ensemble of four model types, then reload it and predict the holdout."""
    model_dir = resolve_output_dir(spark, model_dir, "ensemble")
    features_df = prematch_features(spark, tables_dir, output_dir=model_dir)
    hyperparams = (
        validation.get_best_settings(spark.read.parquet(f"{tuning_dir}/tuning"))
        if tuning_dir
        else None
    )
    ensemble = fit_ensemble(features_df, holdout_start, hyperparams)
    empty_df = create_literal_dataframe(
        spark,
        [],
        f"model_kind string, {_MATCH_SCHEMA}, weight double, {_FORECAST_SCHEMA}",
    )
    if ensemble is None:
        return empty_df
    ensemble.save(spark, model_dir)
    _, holdout_df = split_holdout(features_df, holdout_start)
    return (
        OutcomeModels.load(spark, model_dir)
        .predict(holdout_df)
        .select(*empty_df.columns)
    )


def evaluate_models(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate the saved models on their holdout against the Elo prices, base rates and the accuracy target.

    Also writes precision and recall per model and outcome. Trains the models first if ``model_dir`` is unset.
    """
    features_df = _build_feature_table(Inputs(spark, tables_dir).usable())
    models = _load_or_train_ensemble(spark, model_dir, features_df)
    if models is None:
        return create_literal_dataframe(
            spark,
            [],
            f"model_kind string, league string, season string, {_SCORES_SCHEMA}, meets_target boolean",
        )
    _, holdout_df = split_holdout(features_df, models.holdout_start)
    predictions = materialize(validation.predictions_with_baselines(models, holdout_df))
    comparison = (
        evaluation.score_predictions(predictions, ["model_name", *LEAGUE_SEASON])
        .withColumnRenamed("model_name", "model_kind")
        .withColumn("meets_target", col("accuracy") > evaluation.ACCURACY_TARGET)
    )
    output_dir = resolve_output_dir(spark, output_dir, "evaluate_models")
    stored_df, _ = run_concurrently(
        spark,
        lambda: write_table(comparison, f"{output_dir}/model_comparison"),
        lambda: write_table(
            evaluation.evaluate_predictions(predictions),
            f"{output_dir}/precision_recall",
        ),
    )
    return stored_df


def trained_model_significance(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Run pairwise significance tests among the saved models, the Elo prices and the base rates on the holdout.

    Returns one row per pair, overall and per league. Trains the models first if ``model_dir`` is unset.
    """
    features_df = _build_feature_table(Inputs(spark, tables_dir).usable())
    models = _load_or_train_ensemble(spark, model_dir, features_df)
    predictions = create_literal_dataframe(
        spark, [], f"model_name string, {_MATCH_SCHEMA}, {_FORECAST_SCHEMA}"
    )
    if models is not None:
        predictions = validation.predictions_with_baselines(
            models, split_holdout(features_df, models.holdout_start)[1]
        )
    return compute_model_significance(predictions)


def model_cost_thresholds(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    cost_pcts: Sequence[int] = (50, 100, 200, 400),
    tuning_season: str = "2023-2024",
) -> DataFrame:
    """Tune each saved model's confidence threshold for several costs of a losing bet, and test it on later seasons.

    Costs are percentages of the gain from a winning bet. Trains the models first if ``model_dir`` is unset.
    """
    features_df = _build_feature_table(Inputs(spark, tables_dir).usable())
    models = _load_or_train_ensemble(spark, model_dir, features_df)
    predictions = create_literal_dataframe(
        spark, [], f"model_kind string, {_MATCH_SCHEMA}, {_FORECAST_SCHEMA}"
    )
    if models is not None:
        predictions = models.predict(
            split_holdout(features_df, models.holdout_start)[1]
        )
    curves = materialize(
        evaluation.cost_thresholds(predictions, tuning_season, cost_pcts)
    )
    write_table(
        curves.filter("is_best"),
        f"{resolve_output_dir(spark, output_dir, 'model_cost_thresholds')}/thresholds",
    )
    return curves


def train_context_model(
    spark: SparkSession,
    tables_dir: str,
    kind: str = "logistic",
    holdout_start: str = HOLDOUT_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a model with added context features: recent possession, injuries, rest and the head-to-head record.

    Returns the ten context features for every match, and the saved model's predictions for the holdout.
    ``<model_dir>/scores`` compares it with a baseline of the same model type without those features.
    """
    inputs = Inputs(spark, tables_dir)
    model_dir = resolve_output_dir(spark, model_dir, "context_model")
    usable_matches = materialize(inputs.usable())
    base_features, context_features = run_concurrently(
        spark,
        lambda: features.prematch_features(usable_matches),
        lambda: features.context_features(
            usable_matches,
            in_match.possession_and_injuries(inputs.table("incidents"), usable_matches),
        ),
    )
    features_df = write_table(
        base_features.join(context_features, list(MATCH_ID)), f"{model_dir}/features"
    )
    train_df, holdout_df = split_holdout(features_df, holdout_start)
    all_inputs = MATCH_INPUTS | {name: name for name in features.CONTEXT_FEATURES}
    context_model, baseline_model = run_concurrently(
        spark,
        lambda: fit_models(train_df, [kind], inputs=all_inputs),
        lambda: fit_models(train_df, [kind]),
    )
    if context_model is not None:
        baseline_predictions = baseline_model.predict(holdout_df, [kind])
        holdout_df = _save_and_reload(
            spark, context_model, holdout_start, model_dir
        ).predict(holdout_df, [kind])
        _write_scores(
            {"with_context": holdout_df, "without_context": baseline_predictions},
            [],
            model_dir,
        )
    result_df = create_literal_dataframe(spark, [], _FORECAST_SCHEMA)
    for is_holdout, split_df in ((False, train_df), (True, holdout_df)):
        result_df = result_df.unionByName(
            split_df.withColumn("is_holdout", lit(is_holdout)), allowMissingColumns=True
        )
    return result_df.select(
        *MATCH_ID,
        "result",
        "is_holdout",
        *features.CONTEXT_FEATURES,
        *PROBABILITIES,
        "predicted",
    )


def train_threat_model(
    spark: SparkSession,
    tables_dir: str,
    kind: str = "logistic",
    holdout_start: str = HOLDOUT_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a model with added goal-threat features for both teams, and test for a significant improvement.

    Runs paired holdout tests against the same model type without those features, overall and per league.
    """
    inputs = Inputs(spark, tables_dir)
    model_dir = resolve_output_dir(spark, model_dir, "threat_model")
    usable_matches = materialize(inputs.usable())
    base_features, threat_features = run_concurrently(
        spark,
        lambda: features.prematch_features(usable_matches),
        lambda: goal_threat.pivot_threat_features(
            goal_threat.goal_threat_features(inputs.table("incidents"), usable_matches)
        ),
    )
    features_df = write_table(
        base_features.join(threat_features, list(MATCH_ID)), f"{model_dir}/features"
    )
    train_df, holdout_df = split_holdout(features_df, holdout_start)
    all_inputs = MATCH_INPUTS | {name: name for name in goal_threat.THREAT_FEATURES}
    threat_model, baseline_model = run_concurrently(
        spark,
        lambda: fit_models(train_df, [kind], inputs=all_inputs),
        lambda: fit_models(train_df, [kind]),
    )
    predictions = create_literal_dataframe(
        spark, [], f"model_name string, {_MATCH_SCHEMA}, {_FORECAST_SCHEMA}"
    )
    if threat_model is not None:
        models_by_name = {
            "with_threat": _save_and_reload(
                spark, threat_model, holdout_start, model_dir
            ),
            "without_threat": baseline_model,
        }
        for name, model in models_by_name.items():
            model_predictions = model.predict(holdout_df, [kind]).withColumn(
                "model_name", lit(name)
            )
            predictions = predictions.union(
                model_predictions.select(*predictions.columns)
            )
    return write_table(
        compute_model_significance(predictions), f"{model_dir}/significance"
    )


def in_play_model(
    spark: SparkSession,
    tables_dir: str,
    holdout_start: str = HOLDOUT_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the held-out matches' results from the score and in-play statistics at 15-minute intervals.

    ``<model_dir>/scores`` compares it, per minute mark, with a baseline of historical outcomes by leading side.
    """
    inputs = Inputs(spark, tables_dir)
    model_dir = resolve_output_dir(spark, model_dir, "in_play_model")
    rated_matches = inputs.kickoff_prices().select(
        *MATCH_ID, "kickoff_ts", "result", "home_elo", "away_elo"
    )
    states = write_table(
        in_match.match_states(inputs.table("incidents"), rated_matches),
        f"{model_dir}/states",
    )
    train_df, holdout_df = split_holdout(states, holdout_start)
    predictions = holdout_df.limit(0).withColumns(
        dict.fromkeys(PROBABILITIES, lit(0.0))
    )
    if (model := in_play.fit_in_play_model(train_df)) is not None:
        predictions = _save_and_reload(spark, model, holdout_start, model_dir).predict(
            holdout_df, [ENSEMBLE]
        )
        baseline_predictions = in_play.predict_by_leader(train_df, holdout_df)
        _write_scores(
            {"in_play": predictions, "baseline": baseline_predictions},
            ["minute_mark"],
            model_dir,
        )
    lead_columns = (f"{name}_lead" for name in in_match.LEAD_STATISTICS)
    return predictions.select(
        *MATCH_ID, "minute_mark", "result", *lead_columns, *PROBABILITIES
    )


def _save_and_reload(
    spark: SparkSession, models: OutcomeModels, holdout_start: str, model_dir: str
) -> OutcomeModels:
    replace(models, holdout_start=holdout_start).save(spark, model_dir)
    return OutcomeModels.load(spark, model_dir)


def _write_scores(
    predictions_by_model: Mapping[str, DataFrame], keys: Sequence[str], model_dir: str
) -> None:
    scores = (
        evaluation.score_predictions(
            df.withColumn("model_name", lit(name)), ["model_name", *keys]
        )
        for name, df in predictions_by_model.items()
    )
    target = lit(evaluation.ACCURACY_TARGET)
    write_table(
        reduce(DataFrame.union, scores).withColumn("accuracy_target", target),
        f"{model_dir}/scores",
    )


def predict_fixtures(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict upcoming fixtures with the saved ensemble. Trains one first if ``model_dir`` is unset."""
    inputs = Inputs(spark, tables_dir)
    usable_matches = materialize(inputs.usable())
    models, fixtures = run_concurrently(
        spark,
        lambda: (
            OutcomeModels.load(spark, model_dir)
            if model_dir
            else _load_or_train_ensemble(
                spark, None, _build_feature_table(usable_matches)
            )
        ),
        lambda: materialize(
            features.fixture_features(
                pricing.price_fixtures(inputs.table("fixtures"), usable_matches),
                usable_matches,
            )
        ),
    )
    empty_df = create_literal_dataframe(
        spark, [], f"{_FIXTURE_SCHEMA}, {_FORECAST_SCHEMA}"
    )
    predictions = (
        empty_df
        if models is None
        else models.predict(fixtures, [ENSEMBLE]).select(*empty_df.columns)
    )
    return write_table(
        predictions,
        f"{resolve_output_dir(spark, output_dir, 'predict_fixtures')}/predictions",
    )


def find_model_bets(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    threshold: float = SAFE_BET_THRESHOLD,
    rules: Sequence[str] = BET_RULES,
) -> DataFrame:
    """Find the current prices that qualify as safe bets, using the saved ensemble instead of the Elo prices."""
    inputs = Inputs(spark, tables_dir)
    output_dir = resolve_output_dir(spark, output_dir, "find_model_bets")
    priced_fixtures = predict_fixtures(spark, tables_dir, model_dir, output_dir).join(
        inputs.table("fixtures"), list(MATCH_ID)
    )
    safe_bets_df = bets.select_fixture_safe_bets(
        priced_fixtures, inputs.table("odds_quotes"), threshold, rules
    )
    return write_table(safe_bets_df, f"{output_dir}/model_bets")


def model_backtest(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    threshold: float = SAFE_BET_THRESHOLD,
) -> DataFrame:
    """Backtest the safe-bet rules on the saved ensemble's predictions for its holdout matches."""
    inputs = Inputs(spark, tables_dir)
    features_df = _build_feature_table(inputs.usable())
    models = _load_or_train_ensemble(spark, model_dir, features_df)
    priced_matches = create_literal_dataframe(
        spark, [], f"{_MATCH_SCHEMA}, kickoff_ts timestamp_ntz, {_FORECAST_SCHEMA}"
    )
    if models is not None:
        _, holdout_df = split_holdout(features_df, models.holdout_start)
        priced_matches = materialize(
            models.predict(holdout_df, [ENSEMBLE]).select(*priced_matches.columns)
        )
    return backtest.backtest_forecasts(
        priced_matches, inputs.table("odds_quotes"), threshold
    )


def feature_importance(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank each model's features by permutation importance on the holdout.

    If ``model_dir`` is unset, the four model types are fitted first and ensembled with equal weights.
    """
    features_df = _build_feature_table(Inputs(spark, tables_dir).usable())
    models = (
        OutcomeModels.load(spark, model_dir)
        if model_dir
        else fit_models(split_holdout(features_df)[0])
    )
    if models is None:
        schema = f"model_kind string, feature_name string, matches bigint, {_DEGRADATION_SCHEMA}, importance_rank int"
        return create_literal_dataframe(spark, [], schema)
    return robustness.permutation_importance(
        models, split_holdout(features_df, models.holdout_start)[1]
    )


def stress_test_models(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    faults: Sequence[robustness.FeedFault] = robustness.FEED_FAULTS,
) -> DataFrame:
    """Measure model degradation when the feed has dropped rows, noise or missing history for entire leagues.

    Ratings and form are recomputed from the degraded feed; the models and ground-truth labels are unchanged.
    If ``model_dir`` is unset, the four model types are fitted first and ensembled with equal weights.
    """
    inputs = Inputs(spark, tables_dir)
    features_df = _build_feature_table(inputs.usable())
    saved_models = OutcomeModels.load(spark, model_dir) if model_dir else None
    holdout_start = saved_models.holdout_start if saved_models else HOLDOUT_START
    train_df, holdout_df = split_holdout(features_df, holdout_start)
    models, degraded_df = run_concurrently(
        spark,
        lambda: saved_models or fit_models(train_df),
        lambda: robustness.degraded_features(
            inputs.table("incidents"), faults, holdout_start
        ),
    )
    if models is None:
        return create_literal_dataframe(
            spark,
            [],
            f"model_kind string, scenario string, {_SCORES_SCHEMA}, {_DEGRADATION_SCHEMA}",
        )
    return robustness.stress_scores(models, holdout_df, degraded_df)
