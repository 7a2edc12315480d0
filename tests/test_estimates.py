"""Tests that compare estimation and optimisation jobs with brute-force reference results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.builders import KICKOFF, make_df, incident
from tests.comparing import assert_same_rows, run_sql
from touchline.operators import sketches
from touchline.operators.backtest import bankroll_backtest
from touchline.operators.blending import minimise_on_simplex
from touchline.operators.bootstrap import bootstrap_roi
from touchline.operators.forecasts import fit_ensemble_weights
from touchline.plans import forecasts, markets


def brute_force_simplex_minimum(gram):
    """Return the minimum loss on the simplex by enumerating every subset of ensemble members."""
    min_loss = np.inf
    for size in range(1, len(gram) + 1):
        for members in combinations(range(len(gram)), size):
            submatrix = gram[np.ix_(members, members)]
            weights = np.linalg.solve(submatrix + 1e-11 * np.eye(size), np.ones(size))
            weights /= weights.sum()
            if (weights >= 0).all():
                min_loss = min(min_loss, weights @ submatrix @ weights)
    return min_loss


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(0, 2**32 - 1), st.integers(1, 6), st.integers(1, 12), st.booleans())
def test_simplex_weights_are_optimal_even_for_identical_members(
    seed, n_members, n_samples, with_duplicate
):
    rng = np.random.default_rng(seed)
    errors = (
        rng.normal(size=(n_members, n_samples)) * 0.3 + rng.normal(size=n_samples) * 0.3
    )
    if with_duplicate:
        errors[-1] = errors[0]
    gram = errors @ errors.T / n_samples
    weights = minimise_on_simplex(gram)
    assert (weights >= 0).all() and weights.sum() == pytest.approx(1)
    assert weights @ gram @ weights <= brute_force_simplex_minimum(gram) + 1e-9


def test_fitted_ensemble_weights_minimise_brier_score(spark, awkward_dir):
    members = ["amber", "basalt", "cedar"]
    errors_by_match = defaultdict(dict)
    for row in run_sql("prematch_forecasts", awkward_dir).to_pylist():
        if row["season"] < "2023-2024" and row["model_name"] in members:
            forecast = np.array([row["p_home"], row["p_draw"], row["p_away"]])
            one_hot_result = np.eye(3)["HDA".index(row["result"])]
            errors_by_match[row["league"], row["match_id"]][row["model_name"]] = (
                forecast - one_hot_result
            )
    complete_matches = [
        match for match in errors_by_match.values() if len(match) == len(members)
    ]
    errors = np.array(
        [
            np.concatenate([match[member] for match in complete_matches])
            for member in members
        ]
    )
    gram = errors @ errors.T / len(complete_matches)

    fitted = (
        forecasts.fit_ensemble_weights(spark, str(awkward_dir))
        .orderBy("model_name")
        .collect()
    )
    weights = np.array([row.fitted_weight for row in fitted])
    assert [(row.model_name, row.train_matches) for row in fitted] == [
        (member, len(complete_matches)) for member in members
    ]
    assert [row.model_brier for row in fitted] == pytest.approx(np.diag(gram))
    assert [fitted[0].blend_brier, weights @ gram @ weights] == pytest.approx(
        [brute_force_simplex_minimum(gram)] * 2, abs=1e-9
    )


def test_ensemble_supports_many_members(spark):
    probabilities = np.random.default_rng(0).dirichlet([1, 1, 1], (150, 20))
    names = [f"m{n:03}" for n in range(150)]
    schema = {
        "model_name": "string",
        "league": "string",
        "match_id": "bigint",
        "season": "string",
        "result": "string",
    }
    schema |= dict.fromkeys(("p_home", "p_draw", "p_away"), "double")
    rows = [
        (name, "AAA", n, "2020", "HDA"[n % 3], *p)
        for name, model_probs in zip(names, probabilities)
        for n, p in enumerate(model_probs)
    ]
    weights_df = make_df(spark, "model_weights", [(name, 1.0) for name in names])
    fitted = sorted(
        fit_ensemble_weights(make_df(spark, schema, rows), weights_df, "2021").collect()
    )
    errors = (probabilities - np.eye(3)[np.arange(20) % 3]).reshape(150, -1)
    gradient = errors @ errors.T / 20 @ [row.fitted_weight for row in fitted]
    assert [row.model_brier for row in fitted] == pytest.approx((errors**2).sum(1) / 20)
    assert gradient.min() == pytest.approx(fitted[0].blend_brier)


def test_overlapping_matches_are_staked_from_one_bankroll(spark):
    schema = {"league": "string", "match_id": "bigint", "kickoff_ts": "timestamp_ntz"}
    schedules = {
        "AT_ONCE": (10, 0),
        "OVERLAPPING": (10, 90),
        "IN_TURN": (10, 180),
        "TOO_MANY": (30, 0),
    }
    rows = [
        (league, n, KICKOFF + n * timedelta(minutes=gap))
        for league, (size, gap) in schedules.items()
        for n in range(size)
    ]
    losing_bet = dict(
        bet_rule="value",
        season="s",
        bookmaker="b",
        outcome="H",
        result="A",
        book_odds=2.0,
        edge=1.0,
    )
    result_df = bankroll_backtest(
        make_df(spark, schema, rows).withColumns(
            {name: lit(v) for name, v in losing_bet.items()}
        )
    )
    assert dict(result_df.select("league", "max_drawdown").collect()) == pytest.approx(
        {"AT_ONCE": 0.5, "OVERLAPPING": 0.5, "IN_TURN": 1 - 0.95**10, "TOO_MANY": 0.95}
    )


def test_bootstrap_interval_matches_reference_resampling_regardless_of_partitioning(
    spark,
):
    rng = np.random.default_rng(4)
    match_counts = {"FEW": 29, "SOME": 30, "MANY": 600}
    profits = {
        league: [rng.choice([-1, -1, 1.3, 2.9], rng.integers(1, 4)) for _ in range(n)]
        for league, n in match_counts.items()
    }
    rows = [
        ("value", league, n, float(p))
        for league, group in profits.items()
        for n, match in enumerate(group)
        for p in match
    ]
    bets_df = make_df(
        spark,
        {
            "bet_rule": "string",
            "league": "string",
            "match_id": "bigint",
            "profit": "double",
        },
        rows,
    )
    result_df = bootstrap_roi(bets_df)
    assert_same_rows(result_df, bootstrap_roi(bets_df.repartition(7)))

    for row in result_df.collect():
        totals, counts = np.array(
            [(match.sum(), len(match)) for match in profits[row.league]]
        ).T
        assert (row.matches, row.bets, row.roi) == (
            len(totals),
            counts.sum(),
            pytest.approx(totals.sum() / counts.sum()),
        )
        if row.league == "FEW":
            assert (row.roi_low, row.roi_high) == (None, None)
            continue
        sample_indices = rng.integers(0, row.matches, (20_000, row.matches))
        q01, q05, q95, q99 = np.quantile(
            totals[sample_indices].sum(axis=1) / counts[sample_indices].sum(axis=1),
            [0.01, 0.05, 0.95, 0.99],
        )
        assert q01 <= row.roi_low <= q05 and q95 <= row.roi_high <= q99


def test_approx_match_count_is_within_tolerance_and_ignores_duplicates(spark):
    template = {name: lit(value) for name, value in incident().items()}
    incidents_df = spark.range(60_000).withColumns({**template, "match_id": col("id")})
    baseline, duplicated = (
        sketches.approx_feed_coverage(df).collect()
        for df in (incidents_df, incidents_df.union(incidents_df).repartition(5))
    )
    assert {row.matches for row in baseline} == {row.matches for row in duplicated}
    assert [row.matches for row in baseline] == pytest.approx([60_000] * 3, rel=0.05)
    assert {row.n_rows for row in duplicated} == {120_000}


@pytest.mark.parametrize("source", ["awkward", "generated"])
def test_quote_quantiles_are_within_rank_error(spark, awkward_dir, data_root, source):
    tables_dir = awkward_dir if source == "awkward" else data_root / "sf0.01"
    values = defaultdict(list)
    for row in run_sql("valid_quotes", tables_dir).to_pylist():
        values[row["bookmaker"], "book_odds"].append(row["book_odds"])
        values[row["bookmaker"], "delay_seconds"].append(
            (row["received_at"] - row["quoted_at"]).total_seconds()
        )
    quantiles = markets.approx_quote_quantiles(spark, str(tables_dir)).collect()
    assert len(quantiles) == 6 * len(values)
    for row in quantiles:
        sorted_values = sorted(values[row.bookmaker, row.measure])
        min_rank = bisect_left(sorted_values, row.estimate) + 1
        max_rank = bisect_right(sorted_values, row.estimate)
        tolerance = 0.002 * row.n + 1
        assert row.n == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= row.n * row.pct / 100 <= max_rank + tolerance
