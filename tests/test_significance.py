import math
import random
from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest

from tests.builders import make_df
from tests.comparing import assert_same_rows, run_sql
from touchline.operators import significance
from touchline.operators.significance import apply_holm_correction, sign_flip_test
from touchline.plans.forecasts import model_significance


def p_value_by_enumeration(values):
    sums = [
        sum(sign * value for sign, value in zip(signs, values))
        for signs in product((1, -1), repeat=len(values))
    ]
    return sum(abs(total) >= abs(sum(values)) for total in sums) / len(sums)


def p_value_by_convolution(values):
    """Compute the exact sign-flip p-value for a large sample of small integers."""
    max_sum = sum(map(abs, values))
    pmf = np.zeros(2 * max_sum + 1)
    pmf[max_sum] = 1
    for value in values:
        pmf = (np.roll(pmf, value) + np.roll(pmf, -value)) / 2
    return min(
        1, pmf[np.abs(np.arange(-max_sum, max_sum + 1)) >= abs(sum(values))].sum()
    )


def collect_p_values(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return dict(
        sign_flip_test(
            make_df(spark, {"name": "string", "value": "bigint"}, rows),
            ["name"],
            "value",
        ).collect()
    )


def test_small_group_p_values_match_full_enumeration(spark, limit_groups):
    limit_groups(3)
    rng = random.Random(0)
    groups = {
        str(size): [rng.randrange(-3, 9) * 10**8 for _ in range(size)]
        for size in range(1, 15)
    } | {"0": [0] * 5}
    assert collect_p_values(spark, groups) == {
        name: p_value_by_enumeration(values) for name, values in groups.items()
    }


@pytest.mark.parametrize("group_limit", [10_000, 50])
def test_large_group_p_values_approximate_exact_values(
    spark, limit_groups, group_limit
):
    limit_groups(group_limit)
    rng = random.Random(1)
    groups = {
        f"shifted by {shift}": [rng.randint(-30, 30) + shift for _ in range(300)]
        for shift in range(5)
    }
    groups |= {
        "coin": [1] * 19 + [-1] * 11,
        "flood": [1] * 1540 + [-1] * 1460 + [7, -2],
        "outlier": [500, *[1] * 99],
    }
    p_values = collect_p_values(spark, groups)
    for name, values in groups.items():
        exact = p_value_by_convolution(values)
        assert p_values[name] == pytest.approx(
            exact, abs=0.0002 + 0.035 * math.sqrt(exact * (1 - exact))
        ), name
    assert (
        collect_p_values(spark, {name: values[::-1] for name, values in groups.items()})
        == p_values
    )


def test_holm_correction_is_applied_per_family(spark):
    rows = [("a", 0.01), ("a", 0.01), ("a", 0.015), ("a", 0.3), ("b", 0.6), ("b", 0.7)]
    adjusted_df = apply_holm_correction(
        make_df(spark, {"family": "string", "p_value": "double"}, rows), ["family"]
    )
    assert [row.p_adjusted for row in sorted(adjusted_df.collect())] == pytest.approx(
        [0.04, 0.04, 0.04, 0.3, 1, 1]
    )


def test_model_significance_matches_sql_paired_losses(spark, awkward_dir):
    actual = model_significance(spark, str(awkward_dir)).toArrow()
    paired_losses = run_sql("paired_losses", awkward_dir)
    assert_same_rows(
        actual.select(paired_losses.column_names[:-1]),
        paired_losses.drop_columns("differences"),
    )
    sort_keys = [(name, "ascending") for name in paired_losses.column_names[:4]]
    rows = [
        {**actual_row, **sql_row}
        for actual_row, sql_row in zip(
            *(table.sort_by(sort_keys).to_pylist() for table in (actual, paired_losses))
        )
    ]
    small_samples = [row for row in rows if row["matches"] <= 12]
    assert small_samples and all(
        row["p_value"] == p_value_by_enumeration(row["differences"])
        for row in small_samples
    )
    for _, family in groupby(rows, lambda row: (row["scope"], row["league"])):
        sorted_rows = sorted(family, key=lambda row: row["p_value"])
        adjusted = np.maximum.accumulate(
            [
                (len(sorted_rows) - n) * row["p_value"]
                for n, row in enumerate(sorted_rows)
            ]
        )
        assert [row["p_adjusted"] for row in sorted_rows] == pytest.approx(
            adjusted.clip(0, 1)
        )


def test_better_model_is_set_only_for_significant_differences(spark):
    rng = random.Random(2)
    probabilities = {
        "sharp": (0.7, 0.2, 0.1),
        "twin": (0.7, 0.2, 0.1),
        "vague": (0.3, 0.3, 0.4),
    }
    results = rng.choices("HDA", probabilities["sharp"], k=200)
    rows = [
        (model, "all", n, outcome, *p)
        for n, outcome in enumerate(results)
        for model, p in probabilities.items()
    ]
    base_schema = {
        "model_name": "string",
        "league": "string",
        "match_id": "bigint",
        "result": "string",
    }
    predictions_df = make_df(
        spark,
        base_schema | dict.fromkeys(("p_home", "p_draw", "p_away"), "double"),
        rows,
    )
    actual = (
        significance.compute_model_significance(predictions_df)
        .select("model_a", "model_b", "better_model")
        .collect()
    )
    assert Counter(actual) == {
        ("sharp", "twin", None): 2,
        ("sharp", "vague", "sharp"): 2,
        ("twin", "vague", "twin"): 2,
    }
