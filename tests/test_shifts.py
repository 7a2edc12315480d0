"""Tests for change point detection in league trends and for feature drift."""

import math
import random
from datetime import datetime
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from touchline.operators.drift import feature_drift
from touchline.operators.matches import with_result
from touchline.operators.trend_breaks import (
    TIE_TOLERANCE,
    find_change_points,
    detect_trend_breaks,
)


def brute_force_change_points(monthly_values, penalty):
    def compute_cost(change_points):
        segments = (
            sum(monthly_values[start:stop], [])
            for start, stop in pairwise([0, *change_points, len(monthly_values)])
        )
        squared_error = sum(
            (x - Fraction(sum(values), len(values))) ** 2
            for values in segments
            for x in values
        )
        return squared_error + Fraction(penalty) * len(change_points)

    costs = {
        points: compute_cost(points)
        for size in range(len(monthly_values))
        for points in combinations(range(1, len(monthly_values)), size)
    }
    min_cost = min(costs.values())
    return list(
        next(points for points in costs if costs[points] - min_cost <= TIE_TOLERANCE)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3), min_size=1, max_size=2), min_size=1, max_size=7
    ),
    st.sampled_from([0, 1e-10, 1 / 6, 0.5, 2 / 3, 1, 2 * math.log(7)]),
)
def test_change_points_match_brute_force_including_ties(monthly_values, penalty):
    assert find_change_points(
        list(map(len, monthly_values)), list(map(sum, monthly_values)), penalty
    ) == brute_force_change_points(monthly_values, penalty)


def test_large_constant_series_has_no_change_points():
    assert (
        find_change_points(
            [10**9 + n for n in range(500)], [3 * (10**9 + n) for n in range(500)], 0.0
        )
        == []
    )


def test_detects_injected_level_shifts(spark):
    rng = random.Random(0)
    kickoffs = [
        datetime(year, month, 28, 23, 59)
        for year in (2020, 2021, 2022)
        for month in range(1, 13)
        if month != 7
    ]
    rows = [("FLAT", kickoff, 1, 1) for kickoff in kickoffs] + [
        ("ONCE", kickoffs[0], 2, 0)
    ]
    for kickoff in kickoffs:
        level = 3 if datetime(2021, 3, 1) <= kickoff < datetime(2022, 7, 1) else 1
        rows += [("SHIFT", kickoff, level + rng.randrange(2), 0) for _ in range(20)]
    schema = {
        "league": "string",
        "kickoff_ts": "timestamp_ntz",
        "home_goals": "bigint",
        "away_goals": "bigint",
    }
    actual = sorted(
        detect_trend_breaks(with_result(make_df(spark, schema, rows))).collect()
    )
    assert [row[2:] for row in actual if row[:2] == ("SHIFT", "goals")] == [
        (1, "2020-01", "2021-02", 260, pytest.approx(1.5, abs=0.1)),
        (2, "2021-03", "2022-06", 300, pytest.approx(3.5, abs=0.1)),
        (3, "2022-08", "2022-12", 100, pytest.approx(1.5, abs=0.1)),
    ]
    assert len(actual) == 11 and actual[0] == (
        "FLAT",
        "draw",
        1,
        "2020-01",
        "2022-12",
        33,
        1.0,
    )


@pytest.mark.parametrize("group_limit", [1000, 2])
def test_drift_equals_kolmogorov_smirnov_statistic(spark, limit_groups, group_limit):
    limit_groups(group_limit)

    def make_matches_df(**values_by_league_season):
        rows = [
            (*name.split("_"), x)
            for name, values in values_by_league_season.items()
            for x in values
        ]
        return make_df(
            spark, {"league": "string", "season": "string", "x": "double"}, rows
        )

    training_df = make_matches_df(
        A_early=[1.0, 2.0, None], A_late=[2.0, 3.0], C_early=[5.0]
    )
    holdout_df = make_matches_df(
        A_same=[1.0, 2.0000001, 2.0, 3.0], A_up=[3.0, 4.0], A_void=[None], B_new=[7.0]
    )
    assert sorted(
        feature_drift(training_df, holdout_df, ["x"]).drop("feature").collect()
    ) == [
        ("A", "same", 4, 4, 1, 0, 2.0, 2.0, 0.0),
        ("A", "up", 4, 2, 1, 0, 2.0, 3.5, 0.75),
        ("A", "void", 4, 0, 1, 1, 2.0, None, None),
        ("B", "new", 0, 1, 0, 0, None, 7.0, None),
    ]
