"""Tests for the outcome models, covering holdout performance and data leakage."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from tests.builders import append_rows, format_feed_timestamp, make_df, incident
from tests.comparing import assert_same_rows, run_sql
from touchline.functions.outcomes import PROBABILITIES
from touchline.models import robustness, validation
from touchline.models.classifiers import MODEL_KINDS
from touchline.models.ensemble import OutcomeModels, fit_ensemble, split_holdout
from touchline.operators.features import FEATURES, fixture_features, prematch_features
from touchline.operators.matches import with_result
from touchline.operators.pricing import price_fixtures
from touchline.plans import modelling
from touchline.plans.inputs import Inputs

MATCH_KEY_COLUMNS = ["league", "match_id"]
PROBABILITY_COLUMNS = list(PROBABILITIES)


def brier(pdf):
    return (
        (
            (
                pdf[PROBABILITY_COLUMNS].to_numpy()
                - (pdf[["result"]].to_numpy() == list("HDA"))
            )
            ** 2
        )
        .sum(axis=1)
        .mean()
    )


def assert_valid_forecasts(pdf):
    probabilities = pdf[PROBABILITY_COLUMNS].to_numpy()
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    assert probabilities.sum(axis=1) == pytest.approx(1, abs=1e-9)
    assert list(pdf["predicted"]) == [
        "HDA"[index] for index in probabilities.argmax(axis=1)
    ]


@pytest.fixture(scope="module")
def tables(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def elo(tables):
    prices_pdf = run_sql("kickoff_prices", tables).to_pandas()
    return prices_pdf.assign(held_out=prices_pdf["kickoff_ts"] >= "2023-08-01")


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("ensemble"))


@pytest.fixture(scope="module")
def trained(spark, tables, model_dir):
    return modelling.train_ensemble(spark, str(tables), model_dir).toPandas()


@pytest.fixture(scope="module")
def features(spark, trained, model_dir):
    return spark.read.parquet(f"{model_dir}/features")


def test_all_models_cover_holdout_with_brier_score_comparable_to_elo(trained, elo):
    holdout_pdf = elo[elo["held_out"]]
    assert set(trained["model_kind"]) == {*MODEL_KINDS, "ensemble"}
    for _, pdf in trained.groupby("model_kind"):
        assert sorted(map(tuple, pdf[[*MATCH_KEY_COLUMNS, "result"]].values)) == sorted(
            map(tuple, holdout_pdf[[*MATCH_KEY_COLUMNS, "result"]].values)
        )
        assert_valid_forecasts(pdf)
        assert brier(pdf) <= brier(holdout_pdf) + 0.03


def test_ensemble_is_weighted_mean_of_members(trained):
    members_pdf, ensemble_pdf = (
        pdf.set_index(MATCH_KEY_COLUMNS)
        for _, pdf in trained.groupby(trained["model_kind"] == "ensemble")
    )
    weights = members_pdf.groupby("model_kind")["weight"].first()
    assert (
        (weights >= 0).all()
        and weights.sum() == pytest.approx(1)
        and set(ensemble_pdf["weight"]) == {1}
    )
    weighted_means_pdf = (
        members_pdf[PROBABILITY_COLUMNS]
        .mul(members_pdf["weight"], axis=0)
        .groupby(MATCH_KEY_COLUMNS)
        .sum()
    )
    assert (
        np.abs(
            (weighted_means_pdf - ensemble_pdf[PROBABILITY_COLUMNS]).to_numpy()
        ).max()
        < 1e-9
    )


def test_standalone_model_predictions_match_ensemble_member(spark, tables, trained):
    standalone_df = modelling.outcome_model_boosted(spark, str(tables))
    assert_same_rows(
        standalone_df,
        spark.createDataFrame(
            trained[trained["model_kind"] == "boosted"][standalone_df.columns]
        ),
    )


def test_refit_with_modified_holdout_matches_saved_models(spark, trained, features):
    train_df, holdout_df = split_holdout(features)
    modified_holdout_df = holdout_df.withColumns(
        {"result": lit("A"), "home_elo": lit(9000.0)}
    )
    refitted_models = fit_ensemble(
        train_df.unionByName(modified_holdout_df).repartition(3)
    )
    assert_same_rows(
        refitted_models.predict(holdout_df).select(*trained.columns),
        spark.createDataFrame(trained),
    )


def test_evaluation_scores_saved_models_and_both_baselines(
    spark, tables, trained, model_dir, elo, tmp_path
):
    metrics_pdf = modelling.evaluate_models(
        spark, str(tables), model_dir, str(tmp_path)
    ).toPandas()
    holdout_pdf = elo[elo["held_out"]]
    base_rates = elo[~elo["held_out"]]["result"].value_counts(normalize=True)
    expected = {kind: brier(pdf) for kind, pdf in trained.groupby("model_kind")}
    expected |= {
        "elo": brier(holdout_pdf),
        "base_rate": brier(
            holdout_pdf.assign(
                **dict(zip(PROBABILITY_COLUMNS, base_rates[list("HDA")]))
            )
        ),
    }
    actual = {
        kind: np.average(pdf["brier"], weights=pdf["matches"])
        for kind, pdf in metrics_pdf.groupby("model_kind")
    }
    assert actual == pytest.approx(expected)
    assert len(metrics_pdf) == 7 * holdout_pdf.groupby(["league", "season"]).ngroups
    assert (metrics_pdf["meets_target"] == (metrics_pdf["accuracy"] > 0.6)).all()
    assert (
        spark.read.parquet(str(tmp_path / "precision_recall"))
        .where("scope = 'model'")
        .count()
        == 7 * 3
    )


def test_every_priced_fixture_gets_a_prediction(spark, tables, trained, model_dir):
    predictions_df = modelling.predict_fixtures(spark, str(tables), model_dir)
    rating_columns = [*MATCH_KEY_COLUMNS, "home_elo", "away_elo"]
    assert_same_rows(
        predictions_df.select(*rating_columns),
        run_sql("price_fixtures", tables).select(rating_columns),
    )
    assert_valid_forecasts(predictions_df.toPandas())


def test_model_bets_use_ensemble_probabilities(
    spark, tables, trained, model_dir, tmp_path
):
    bets = modelling.find_model_bets(
        spark, str(tables), model_dir, str(tmp_path), rules=["value"]
    ).collect()
    predictions = {
        row.match_id: row
        for row in spark.read.parquet(str(tmp_path / "predictions")).collect()
    }
    assert bets
    for bet in bets:
        assert (
            bet.p_model
            == predictions[bet.match_id][PROBABILITY_COLUMNS["HDA".index(bet.outcome)]]
        )
        assert bet.p_model * bet.book_odds >= 1.1 - 1e-9


def test_model_backtest_matches_pandas_reference(spark, tables, trained, model_dir):
    odds_pdf = (
        run_sql("closing_odds", tables)
        .to_pandas()
        .merge(trained[trained["model_kind"] == "ensemble"], on=MATCH_KEY_COLUMNS)
    )
    p_model = odds_pdf[PROBABILITY_COLUMNS].to_numpy()[
        np.arange(len(odds_pdf)), odds_pdf["outcome"].map("HDA".index)
    ]
    bets_pdf = (
        odds_pdf[p_model * odds_pdf["book_odds"] >= 1.1]
        .groupby([*MATCH_KEY_COLUMNS, "outcome", "result"], as_index=False)
        .max()
    )
    profit = np.where(
        bets_pdf["outcome"] == bets_pdf["result"], bets_pdf["book_odds"] - 1, -1
    ).sum()
    report_pdf = (
        modelling.model_backtest(spark, str(tables), model_dir)
        .where("bet_rule = 'value'")
        .toPandas()
    )
    assert (report_pdf["bets"].sum(), report_pdf["profit"].sum()) == (
        len(bets_pdf),
        pytest.approx(profit),
    )


def test_fixture_features_equal_prematch_features_of_next_match(spark, awkward_dir):
    matches_df = Inputs(spark, str(awkward_dir)).usable()
    latest_keys_df = matches_df.groupBy("league").agg(
        max_by("match_id", struct("kickoff_ts", "match_id")).alias("match_id")
    )
    history_df = matches_df.join(latest_keys_df, MATCH_KEY_COLUMNS, "anti")
    fixtures_df = matches_df.join(latest_keys_df, MATCH_KEY_COLUMNS).select(
        *MATCH_KEY_COLUMNS,
        "home_team",
        "away_team",
        col("kickoff_ts").alias("scheduled_at"),
    )
    expected_df = (
        prematch_features(matches_df)
        .join(latest_keys_df, MATCH_KEY_COLUMNS)
        .select(*MATCH_KEY_COLUMNS, *FEATURES)
    )
    assert_same_rows(
        fixture_features(price_fixtures(fixtures_df, history_df), history_df),
        expected_df,
    )


def test_features_have_no_leakage_from_current_or_future_matches(spark, awkward_dir):
    matches_df = Inputs(spark, str(awkward_dir), ["HOT"]).usable()
    cutoff_match = matches_df.orderBy("kickoff_ts", "match_id").collect()[40]
    sort_key = struct("kickoff_ts", "match_id")
    cutoff = struct(
        lit(str(cutoff_match.kickoff_ts)).cast("timestamp_ntz"),
        lit(cutoff_match.match_id).cast("bigint"),
    )
    modified_matches_df = with_result(
        matches_df.withColumn(
            "away_goals", when(sort_key >= cutoff, 9).otherwise(col("away_goals"))
        )
    )
    baseline_df, modified_df = (
        prematch_features(df).select(*MATCH_KEY_COLUMNS, "kickoff_ts", *FEATURES)
        for df in (matches_df, modified_matches_df)
    )
    assert_same_rows(
        modified_df.where(sort_key <= cutoff), baseline_df.where(sort_key <= cutoff)
    )
    assert modified_df.exceptAll(baseline_df).count() > 0


def test_cross_validation_uses_walk_forward_splits(spark, features, elo):
    folds = validation.cross_validate(features).collect()
    assert sorted(row.season for row in folds) == [
        s for s in sorted(set(elo["season"])) if (elo["season"] < s).sum() >= 100
    ]
    for fold in folds:
        test_pdf = elo[elo["season"] == fold.season]
        assert (fold.train_matches, fold.test_matches) == (
            (elo["season"] < fold.season).sum(),
            len(test_pdf),
        )
        assert fold.elo_brier == pytest.approx(brier(test_pdf))
        assert fold.train_matches < 1000 or fold.brier <= fold.elo_brier + 0.04


def test_tuning_rejects_over_regularized_model(features):
    tuning_df = validation.tune_hyperparameters(
        features,
        {
            "logistic": [{"regParam": 1000.0}, {"regParam": 0.05}],
            "neural": [{"hidden": 3}],
        },
    )
    assert validation.get_best_settings(tuning_df) == {
        "logistic": {"regParam": 0.05},
        "neural": {"hidden": 3},
    }
    assert (
        {row.folds for row in tuning_df.collect()}
        == {len(validation.walk_forward_seasons(features))}
        != {2}
    )


def test_permutation_importance_detects_injected_signal(spark, features):
    fouls = coalesce("away_avg_fouls", lit(0.0))
    low, high = features.approxQuantile("away_avg_fouls", [0.4, 0.6], 0)
    synthetic_df = features.withColumn(
        "result", when(fouls > high, "H").when(fouls > low, "D").otherwise("A")
    )
    train_df, holdout_df = split_holdout(synthetic_df)
    importances = robustness.permutation_importance(
        modelling.fit_models(train_df), holdout_df
    ).collect()
    assert len(importances) == 5 * len(FEATURES)
    assert {row.feature_name for row in importances if row.importance_rank == 1} == {
        "away_avg_fouls"
    }


def test_brier_score_is_unchanged_without_faults_and_degrades_with_severe_faults(
    spark, tables, trained, model_dir
):
    faults = [
        robustness.FeedFault("harmless"),
        robustness.FeedFault("thin", rows_lost=0.9),
        robustness.FeedFault("scrambled", sides_swapped=0.5),
        robustness.FeedFault("no_history", leagues_without_history=1.0),
    ]
    scores_df = modelling.stress_test_models(
        spark, str(tables), model_dir, faults
    ).where("model_kind = 'ensemble'")
    brier_increases = {row.scenario: row.brier_increase for row in scores_df.collect()}
    assert (
        brier_increases.pop("none"),
        brier_increases.pop("harmless"),
    ) == pytest.approx((0, 0), abs=1e-9)
    assert len(brier_increases) == 3 and min(brier_increases.values()) > 0.01


def make_train_and_holdout_incidents(train_codes):
    match_dates = [datetime(2020, 9, 1) + timedelta(days=n) for n in range(3)] + [
        datetime(2024, 1, 1)
    ]
    return [
        incident(
            code,
            match_id=n,
            home_team=f"H{n}",
            away_team=f"A{n}",
            event_time=format_feed_timestamp(match_date),
        )
        for n, (code, match_date) in enumerate(
            zip([*train_codes, "GOAL1"], match_dates)
        )
    ]


def test_training_succeeds_without_team_history(spark, tmp_path):
    append_rows(
        tmp_path, incidents=make_train_and_holdout_incidents(["GOAL1", "GOAL2", "F1"])
    )
    predictions_pdf = modelling.train_ensemble(spark, str(tmp_path)).toPandas()
    assert len(predictions_pdf) == 5
    assert_valid_forecasts(predictions_pdf)


def test_training_uses_best_saved_hyperparameters(spark, tmp_path):
    append_rows(
        tmp_path, incidents=make_train_and_holdout_incidents(["GOAL1", "GOAL2", "F1"])
    )
    tuning_results = [
        ("logistic", '{"regParam": 0.7}', True),
        ("logistic", '{"regParam": 9.0}', False),
    ]
    schema = {"model_kind": "string", "settings": "string", "is_best": "boolean"}
    make_df(spark, schema, tuning_results).write.parquet(str(tmp_path / "tuning"))
    modelling.train_ensemble(
        spark, str(tmp_path), str(tmp_path / "models"), tuning_dir=str(tmp_path)
    )
    (logistic,) = (
        OutcomeModels.load(spark, str(tmp_path / "models"))
        .classifiers["logistic"]
        .stages
    )
    assert logistic.getRegParam() == 0.7


def test_returns_no_predictions_when_training_data_lacks_an_outcome_class(
    spark, tmp_path
):
    append_rows(
        tmp_path,
        incidents=make_train_and_holdout_incidents(["GOAL1", "GOAL2", "GOAL2"]),
    )
    assert modelling.outcome_model_forest(spark, str(tmp_path)).count() == 0


def test_load_raises_after_interrupted_save(
    spark, trained, model_dir, tmp_path, monkeypatch
):
    models = OutcomeModels.load(spark, model_dir)
    models.save(spark, str(tmp_path))
    monkeypatch.setattr(models.classifiers["neural"], "write", lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        models.save(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        OutcomeModels.load(spark, str(tmp_path))


def test_single_model_uses_two_checkpoints(spark, awkward_dir, monkeypatch):
    dataframe_cls = type(spark.range(0))
    checkpoint_calls = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpoint_calls.append(df.columns) or original_checkpoint(df),
    )
    assert modelling.outcome_model(spark, str(awkward_dir)).count() > 0
    assert len(checkpoint_calls) == 2


def test_fold_scoring_does_not_rescan_other_seasons(spark, tmp_path, capsys):
    columns = [
        "'AAA' AS league",
        "id AS match_id",
        "string(id % 4) AS season",
        "elt(1 + int(id % 3), 'H', 'D', 'A')",
    ]
    df = (
        spark.range(120)
        .selectExpr(*columns)
        .toDF("league", "match_id", "season", "result")
    )
    df.withColumns(dict.fromkeys(FEATURES, df.match_id / 120)).write.parquet(
        str(tmp_path / "features")
    )
    fold = validation._Fold.of(spark.read.parquet(str(tmp_path / "features")), "2")
    fold.test.explain()
    assert "FileScan" not in capsys.readouterr().out
    assert fold.run("logistic", None)[:2] == (60, 30)
