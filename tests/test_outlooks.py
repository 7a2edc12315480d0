"""Test the goal model, season outlook, calibration and cost thresholds against brute-force or hand-computed results."""

import math
import random
from collections import Counter
from itertools import permutations, product

import numpy as np
import pytest

from tests.builders import KICKOFF, RESULTS_SCHEMA, make_df, result
from touchline.operators.calibration import (
    apply_calibration_curves,
    fit_calibration_curves,
)
from touchline.operators.evaluation import cost_thresholds
from touchline.operators.goal_model import fit_strengths, forecast_goals
from touchline.operators.season_outlook import season_outlook

SEASON = "2020-2021"
SCORES_SCHEMA = {**RESULTS_SCHEMA, "home_goals": "bigint", "away_goals": "bigint"}
PROBABILITY_SCHEMA = dict.fromkeys(("p_home", "p_draw", "p_away"), "double")
FORECASTS_SCHEMA = {"model_name": "string", "result": "string", **PROBABILITY_SCHEMA}


def played(match_id, home, away, home_goals, away_goals, league="AAA"):
    return {
        **result(match_id, SEASON, home, away, None, league),
        "home_goals": home_goals,
        "away_goals": away_goals,
    }


def assert_maximises_the_likelihood(strengths_df, matches):
    coefficients = {tuple(row[:3]): row.value for row in strengths_df.collect()}
    gradients = {key: -10 * strength for key, strength in coefficients.items()}
    for match, (side, opponent) in product(
        matches, [("home", "away"), ("away", "home")]
    ):
        signs = {
            ("level", None): 1,
            ("attack", match[f"{side}_team"]): 1,
            ("defence", match[f"{opponent}_team"]): -1,
        }
        signs = {
            (match["league"], *key): sign
            for key, sign in {**signs, ("advantage", None): side == "home"}.items()
        }
        residual = match[f"{side}_goals"] - math.exp(
            sum(sign * coefficients[key] for key, sign in signs.items())
        )
        gradients |= {
            key: gradients[key] + sign * residual for key, sign in signs.items()
        }
    assert max(map(abs, gradients.values())) < 3e-5


def test_strengths_maximise_the_penalised_likelihood(spark):
    rng = random.Random(0)
    rows = [
        played(
            n,
            *rng.sample("ABCDEFGH"[n % 2 :: 2], 2),
            rng.randrange(5),
            rng.randrange(3),
        )
        for n in range(900)
    ]
    rows += [
        played(1, "attack:X", "Y", 5000, 0, "ROUT"),
        played(2, "Y", "Z", 0, 0, "ROUT"),
        played(1, "A", "B", 0, 0, "DULL"),
    ]
    assert_maximises_the_likelihood(
        fit_strengths(make_df(spark, SCORES_SCHEMA, rows)), rows
    )


def test_league_above_group_limit_is_fitted_with_joins(spark, limit_groups):
    limit_groups(2)
    rows = [
        played(1, "A", "B", 2, 1),
        played(2, "B", "C", 1, 0),
        played(1, "A", "B", 3, 0, "SMALL"),
    ]
    assert_maximises_the_likelihood(
        fit_strengths(make_df(spark, SCORES_SCHEMA, rows)), rows
    )


def test_goal_forecasts_match_poisson_score_matrix(spark):
    schema = {"league": "string", "kind": "string", "team": "string", "value": "double"}
    strengths = [
        ("level", None, 0.25),
        ("advantage", None, 0.5),
        ("attack", "A", 2.0),
        ("defence", "A", 1.5),
    ]
    fixtures = [
        ("AAA", 1, "A", "New", KICKOFF),
        ("BBB", 2, "A", "A", KICKOFF),
        ("AAA", 3, "A", None, KICKOFF),
    ]
    forecasts_df = forecast_goals(
        make_df(spark, "fixtures", fixtures),
        make_df(spark, schema, [("AAA", *row) for row in strengths]),
    )
    for row, log_rates in zip(
        sorted(forecasts_df.collect()), [(2.75, -1.25), (0, 0)], strict=True
    ):
        home_pmf, away_pmf = (
            [
                math.exp(n * log_rate - math.exp(log_rate)) / math.factorial(n)
                for n in range(100)
            ]
            for log_rate in log_rates
        )
        score_matrix = np.outer(home_pmf, away_pmf)
        outcome_probs = (
            np.tril(score_matrix, -1).sum(),
            np.trace(score_matrix),
            np.triu(score_matrix, 1).sum(),
        )
        assert row[2:] == pytest.approx(
            (*np.exp(log_rates), *outcome_probs), rel=1e-9, abs=0
        )


@pytest.mark.parametrize("limit", [1_000_000, 100], ids=["in_tasks", "with_joins"])
def test_season_outlook_approximates_exhaustive_enumeration(spark, limit_groups, limit):
    fixtures = [
        ("A", "B", 0.5, 0.3, 0.2),
        ("B", "C", 0.9, 0.2, -0.1),
        ("C", "A", 0.3, 0.3, 0.4),
    ]
    current_points = Counter(A=1, B=1, C=0, D=3, E=0)
    expected_p_first = Counter()
    expected_ranks = Counter()
    expected_points = Counter()
    for outcomes in product(range(3), repeat=len(fixtures)):
        final_points, scenario_prob = current_points.copy(), 1.0
        for (home, away, *outcome_probs), outcome in zip(fixtures, outcomes):
            final_points.update({home: (3, 1, 0)[outcome], away: (0, 1, 3)[outcome]})
            scenario_prob *= max(outcome_probs[outcome], 0) / sum(
                max(p, 0) for p in outcome_probs
            )
        leaders = [
            team
            for team in final_points
            if final_points[team] == max(final_points.values())
        ]
        for team in final_points:
            expected_points[team] += scenario_prob * final_points[team]
            expected_p_first[team] += scenario_prob * (team in leaders) / len(leaders)
            expected_ranks[team] += scenario_prob * (
                1 + sum(points > final_points[team] for points in final_points.values())
            )

    limit_groups(limit)
    rows = [
        ("AAA", 2**60 + n, h, a, SEASON, None, None, *p)
        for n, (h, a, *p) in enumerate([*fixtures, ("Z", "Z", 1, 0, 0)])
    ]
    history = [
        played(1, "A", "B", 0, 0),
        played(2, "D", "E", 1, 0),
        played(3, "A", "B", 1, 0, "ENDED"),
    ]
    actual = sorted(
        season_outlook(
            make_df(spark, RESULTS_SCHEMA | PROBABILITY_SCHEMA, rows),
            make_df(spark, SCORES_SCHEMA, history),
        ).collect()
    )
    assert [row[2:5] for row in actual] == [
        ("A", 1, 2),
        ("B", 1, 2),
        ("C", 0, 2),
        ("D", 3, 0),
        ("E", 0, 0),
    ]
    assert {row.team: row.expected_points for row in actual} == pytest.approx(
        expected_points
    )
    assert {row.team: row.p_first for row in actual} == pytest.approx(
        expected_p_first, abs=0.02
    )
    assert {row.team: row.mean_place for row in actual} == pytest.approx(
        expected_ranks, abs=0.05
    )
    assert (actual[-1].p_first, sum(row.p_first for row in actual)) == (
        0,
        pytest.approx(1),
    )


def test_season_outlook_is_independent_of_group_limit(spark, limit_groups):
    rows = [
        (
            "AAA",
            (-1) ** n * (2**60 + n),
            home,
            away,
            SEASON,
            None,
            None,
            0.45,
            0.3,
            0.25,
        )
        for n, (home, away) in enumerate(permutations("ABCD", 2))
    ]
    fixtures_df = make_df(spark, RESULTS_SCHEMA | PROBABILITY_SCHEMA, rows)
    history_df = make_df(spark, SCORES_SCHEMA, [played(1, "A", "B", 1, 0)])
    single_task_rows = sorted(season_outlook(fixtures_df, history_df, 300).collect())
    limit_groups(100)
    join_based_rows = sorted(season_outlook(fixtures_df, history_df, 300).collect())
    assert [row.team for row in single_task_rows] == list("ABCD")
    assert list(map(tuple, single_task_rows)) == [
        pytest.approx(tuple(row), abs=1e-12) for row in join_based_rows
    ]


def test_large_season_is_ranked_in_blocks_without_exploding_trials(
    spark, limit_groups, monkeypatch, capsys
):
    rows = [
        ("AAA", n, *teams, SEASON, None, None, 0.45, 0.3, 0.25)
        for n, teams in enumerate(permutations("ABCDE", 2))
    ]
    fixtures_df = make_df(spark, RESULTS_SCHEMA | PROBABILITY_SCHEMA, rows)
    history_df = make_df(spark, SCORES_SCHEMA, [played(1, "A", "F", 1, 1)])
    single_task_rows = sorted(season_outlook(fixtures_df, history_df, 100).collect())
    limit_groups(700)
    monkeypatch.setattr("touchline.operators.season_outlook._BLOCK_TOTALS", 6 * 7)
    blockwise_df = season_outlook(fixtures_df, history_df, 100)
    blockwise_df.explain()
    assert "Generate" not in capsys.readouterr().out
    assert list(map(tuple, single_task_rows)) == [
        pytest.approx(tuple(row), abs=1e-12) for row in sorted(blockwise_df.collect())
    ]


def test_range_partitioned_isotonic_fit_matches_min_max_formula(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(0)
    predicted_probs = rng.integers(0, 60, 400) / 60
    labels = rng.random(400) < predicted_probs**2
    rows = [
        ("amber", "H" if is_home_win else "A", p, 0.0, 1 - p)
        for p, is_home_win in zip(predicted_probs, labels)
    ]
    knots_df = (
        fit_calibration_curves(make_df(spark, FORECASTS_SCHEMA, rows))
        .filter("outcome = 'H'")
        .select("probability", "value")
    )
    unique_probs = np.unique(predicted_probs)
    expected = [
        max(
            min(
                labels[(low <= predicted_probs) & (predicted_probs <= high)].mean()
                for high in unique_probs[n:]
            )
            for low in unique_probs[: n + 1]
        )
        for n in range(len(unique_probs))
    ]
    assert np.interp(unique_probs, *zip(*sorted(knots_df.collect()))) == pytest.approx(
        expected
    )


def test_calibration_applies_curves_or_falls_back_to_original_forecast(spark):
    schema = {
        "model_name": "string",
        "outcome": "string",
        "probability": "double",
        "value": "double",
    }
    knots = [
        ("H", 0.25, 0.0),
        ("H", 0.75, 0.5),
        ("D", 0.3, 0.0),
        ("A", 0.125, 0.0),
        ("A", 0.25, 0.75),
    ]
    rows = [
        ("amber", "1", 0.5, 0.0, 0.5),
        ("amber", "2", 0.125, 0.875, 0.0),
        ("new", "3", 0.5, 0.25, 0.25),
    ]
    calibrated_df = apply_calibration_curves(
        make_df(spark, FORECASTS_SCHEMA, rows),
        make_df(spark, schema, [("amber", *row) for row in knots]),
    )
    assert sorted(calibrated_df.collect()) == [
        ("amber", "1", 0.25, 0.0, 0.75, True),
        (*rows[1], False),
        (*rows[2], False),
    ]


def test_higher_false_positive_cost_raises_threshold_regardless_of_test_seasons(spark):
    tuning_rows = [(SEASON, "H", 0.7), (SEASON, "A", 0.6), (SEASON, "H", 0.55)]
    rows = [
        ("forest", *case, 0.0, 1 - case[2])
        for case in [*tuning_rows, *[("2021-2022", "H", 0.6)] * 9]
    ]
    predictions_df = make_df(
        spark,
        {
            "model_kind": "string",
            "season": "string",
            "result": "string",
            **PROBABILITY_SCHEMA,
        },
        rows,
    )
    best_thresholds_df = cost_thresholds(predictions_df, SEASON, [50, 100]).filter(
        "is_best AND outcome = 'H'"
    )
    assert [row[2:-1] for row in sorted(best_thresholds_df.collect())] == [
        (50, 55, 3, 2, 1.5, 9, 9, 9, 1, 1),
        (100, 70, 1, 1, 1, 0, 0, 0, None, 0),
    ]
