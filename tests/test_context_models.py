"""Tests for models with additional features: pre-match context and in-play match state."""

import numpy as np
import pytest
from pyspark.sql.functions import avg

from tests.builders import make_df, incident
from tests.comparing import run_sql
from tests.test_models import assert_valid_forecasts, brier
from touchline.models.ensemble import OutcomeModels, split_holdout
from touchline.operators.goal_threat import THREAT_FEATURES
from touchline.operators.in_match import match_states
from touchline.operators.matches import MATCH_ID, match_table
from touchline.plans import modelling


def test_context_model_is_no_worse_than_elo_on_holdout(spark, data_root, tmp_path):
    predictions = modelling.train_context_model(
        spark, str(data_root / "sf0.01"), model_dir=str(tmp_path)
    ).toPandas()
    elo = run_sql("kickoff_prices", data_root / "sf0.01").to_pandas()
    holdout = predictions[predictions["is_holdout"]]
    assert (
        len(predictions) == len(elo)
        and predictions[~predictions["is_holdout"]]["predicted"].isna().all()
    )
    assert_valid_forecasts(holdout)
    assert brier(holdout) <= brier(elo[elo["kickoff_ts"] >= "2023-08-01"])
    scores = {
        row.model_name: row.brier
        for row in spark.read.parquet(str(tmp_path / "scores")).collect()
    }
    assert (
        scores["with_context"]
        == pytest.approx(brier(holdout))
        != scores["without_context"]
    )


def test_match_state_counts_only_incidents_up_to_minute_mark(spark):
    events = [
        ("GOAL1", 15),
        ("GOAL2", 16),
        ("GOAL2", 16),
        ("CR1", 75),
        ("SHG2", 76),
        ("SHG1", 0),
    ]
    rows = [
        *(incident(code, match_minute=minute) for code, minute in events),
        incident("F1", match_id=102),
    ]
    incidents_df = make_df(
        spark, "incidents", [*rows, incident("GOAL1", event_time=None)]
    )
    states_df = match_states(
        incidents_df, match_table(incidents_df).select("league", "match_id")
    ).drop("league")
    assert sorted(
        states_df.select(
            "match_id", "minute_mark", *(n for n in states_df.columns if "lead" in n)
        ).collect()
    ) == [
        *(
            (101, 15, 1, 0, 0),
            (101, 30, -1, 0, 0),
            (101, 45, -1, 0, 0),
            (101, 60, -1, 0, 0),
            (101, 75, -1, 0, 1),
        ),
        *((102, mark, 0, 0, 0) for mark in (15, 30, 45, 60, 75)),
    ]


def test_in_play_model_beats_baseline_and_improves_as_match_progresses(
    spark, data_root, tmp_path
):
    predictions = modelling.in_play_model(
        spark, str(data_root / "sf0.01"), model_dir=str(tmp_path)
    ).toPandas()
    scores = dict(
        spark.read.parquet(str(tmp_path / "scores"))
        .groupBy("model_name")
        .agg(avg("brier"))
        .collect()
    )
    assert (
        scores["in_play"] == pytest.approx(brier(predictions))
        and scores["in_play"] < scores["baseline"]
    )
    assert (
        np.diff([brier(group) for _, group in predictions.groupby("minute_mark")]) < 0
    ).all()


def test_threat_model_evaluation_matches_saved_model_predictions(
    spark, data_root, tmp_path
):
    evaluation = modelling.train_threat_model(
        spark, str(data_root / "sf0.01"), model_dir=str(tmp_path)
    ).toPandas()
    features_df = spark.read.parquet(str(tmp_path / "features"))
    threats = (
        run_sql("goal_threat_features", data_root / "sf0.01")
        .to_pandas()
        .set_index(list(MATCH_ID))
    )
    predictions = (
        OutcomeModels.load(spark, str(tmp_path))
        .predict(split_holdout(features_df)[1], ["logistic"])
        .toPandas()
    )
    for feature, (side, name) in THREAT_FEATURES.items():
        joined = predictions.join(
            threats[threats["side"] == side][name], list(MATCH_ID)
        )
        assert np.allclose(joined[feature], joined[name], equal_nan=True)
    (overall,) = evaluation[evaluation["scope"] == "overall"].itertuples()
    assert (overall.model_a, overall.matches) == ("with_threat", len(predictions))
    assert overall.brier_a == pytest.approx(brier(predictions)) != overall.brier_b
    assert evaluation["matches"].sum() == 2 * len(predictions)


def test_trained_models_significantly_outperform_base_rates(spark, data_root):
    significance_df = modelling.trained_model_significance(
        spark, str(data_root / "sf0.01")
    ).where("scope = 'overall'")
    pairs = {(row.model_a, row.model_b): row for row in significance_df.collect()}
    elo = (
        run_sql("kickoff_prices", data_root / "sf0.01")
        .to_pandas()
        .query("kickoff_ts >= '2023-08-01'")
    )
    assert len(pairs) == 21 and {row.matches for row in pairs.values()} == {len(elo)}
    assert pairs["elo", "ensemble"].brier_a == pytest.approx(brier(elo))
    assert all(
        row.better_model == model_b
        for (model_a, model_b), row in pairs.items()
        if model_a == "base_rate"
    )
