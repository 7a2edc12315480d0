import random
from datetime import timedelta

import numpy as np
import pytest

from tests.builders import KICKOFF, format_feed_timestamp, make_df, incident
from touchline.operators.goal_threat import (
    goal_threat_features,
    count_match_transitions,
)
from touchline.operators.matches import match_table, filter_usable_matches

STEMS = ["BOX", "PRESS", "CR", "SHG", "F", "GOAL"]


def make_incident_log(matches):
    """Build incidents for weekly matches between the same two teams from one ordered list of codes per match."""
    return [
        incident(
            code,
            match_id=week,
            incident_number=n,
            event_time=format_feed_timestamp(KICKOFF + timedelta(7 * week, n // 3)),
        )
        for week, codes in enumerate(matches)
        for n, code in enumerate(codes)
    ]


def collect_threats(spark, incident_log):
    incidents_df = make_df(spark, "incidents", incident_log)
    rows = goal_threat_features(
        incidents_df, filter_usable_matches(match_table(incidents_df))
    ).collect()
    return {(row.match_id, row.side): row[-3:] for row in rows}


def reference_threat(matches, suffix):
    """Return the transition count and goal threat, computed from the Markov chain's fundamental matrix."""
    counts = np.zeros((len(STEMS) - 1, len(STEMS) + 1))
    for codes in matches:
        for code, next_code in zip(codes, [*codes[1:], ""]):
            if code.endswith(suffix) and not code.startswith("GOAL"):
                counts[
                    STEMS.index(code[:-1]),
                    STEMS.index(next_code[:-1]) if next_code.endswith(suffix) else -1,
                ] += 1
    if not counts.any():
        return 0, None
    transition_probs = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    goal_probs = (
        np.linalg.inv(np.eye(len(counts)) - transition_probs[:, :-2])
        @ transition_probs[:, -2]
    )
    return counts.sum(), pytest.approx(
        np.average(goal_probs, weights=counts.sum(1)), abs=1e-12
    )


@pytest.fixture(scope="module")
def matches():
    rng = random.Random(0)
    return [
        [rng.choice(STEMS) + rng.choice("1112") for _ in range(rng.choice([30, 500]))]
        for _ in range(9)
    ]


@pytest.mark.parametrize("group_limit", [10_000, 4])
def test_threats_match_dense_matrix_reference(
    spark, limit_groups, matches, group_limit
):
    limit_groups(group_limit)
    expected = {
        (week, side): (
            *reference_threat(recent_matches, team_suffix),
            reference_threat(recent_matches, opponent_suffix)[1],
        )
        for week, recent_matches in (
            (week, matches[max(week - 5, 0) : week]) for week in range(len(matches))
        )
        for side, team_suffix, opponent_suffix in (
            ("home", "1", "2"),
            ("away", "2", "1"),
        )
    }
    assert collect_threats(spark, make_incident_log(matches)) == expected


def test_threat_has_no_leakage_from_current_or_future_matches(spark, matches):
    before, after = (
        collect_threats(spark, make_incident_log(history))
        for history in (matches, [*matches[:6], *[["BOX1", "GOAL1"]] * 3])
    )
    assert {
        week for week, side in before if before[week, side] != after[week, side]
    } == {7, 8}


def test_handles_duplicates_timestamp_ties_and_ignored_codes(spark):
    tied_incidents = [
        ("GOAL1", None),
        ("BOX1", 1),
        ("BOX1", 1),
        ("CARD1", 2),
        ("BOX1", 3),
        ("F2", 3),
        ("SHG1", 3),
    ]
    incident_log = [
        incident(code, match_id=0, incident_number=number)
        for code, number in tied_incidents
    ]
    actual = collect_threats(spark, incident_log + make_incident_log([[], ["Begin"]]))
    # Home sequence: three BOX incidents ending in a turnover, then a shot followed by a goal.
    assert actual == {
        **dict.fromkeys([(0, "home"), (0, "away")], (0, None, None)),
        (1, "home"): (4, 0.25, 0.0),
        (1, "away"): (1, 0.0, 0.25),
    }


def test_transition_counts_use_one_shuffle_without_materializing_incidents(
    spark, matches, tmp_path, capsys
):
    make_df(spark, "incidents", make_incident_log(matches)).write.parquet(
        str(tmp_path / "log")
    )
    count_match_transitions(spark.read.parquet(str(tmp_path / "log"))).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("ExistingRDD"),
    ) == (1, 1, 0)


@pytest.mark.parametrize("group_limit", [10_000, 2])
def test_transitions_exclude_incidents_without_valid_timestamp(
    spark, limit_groups, group_limit
):
    limit_groups(group_limit)
    invalid_incidents = [
        incident(code, match_id=0, event_time=text)
        for code in ("BOX1", "F2")
        for text in (None, "soon")
    ]
    actual = collect_threats(
        spark,
        invalid_incidents + make_incident_log([["BOX1", "GOAL1", "CR1"], ["Begin"]]),
    )
    assert (actual[1, "home"], actual[1, "away"]) == ((2, 0.5, None), (0, None, 0.5))
