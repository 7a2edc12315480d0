"""Tests for the physical plans of the highest-volume queries."""

import re

import pytest

from touchline.operators.bets import select_fixture_safe_bets
from touchline.operators.features import fixture_features
from touchline.operators.in_play_odds import extract_state_changes
from touchline.plans import analysis, markets, stages
from touchline.plans.inputs import Inputs
from touchline.session import materialize


@pytest.fixture
def plan_of(spark, awkward_dir, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(job, *args):
        job(spark, str(awkward_dir), *args).explain()
        return capsys.readouterr().out

    return explain


def test_match_stats_uses_one_scan_and_one_shuffle_with_partial_aggregation(plan_of):
    plan = plan_of(stages.match_stats, ["HOT"])
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("HashAggregate"),
    ) == (1, 1, 2)
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan).group(1)
    assert (
        "GreaterThan(match_minute,0)" in pushed_filters
        and "EqualTo(league,HOT)" in pushed_filters
    )
    assert (
        "incident_number" not in plan and "Python" not in plan and "Arrow" not in plan
    )


def test_unused_counters_are_pruned(plan_of):
    plan = plan_of(analysis.league_trends)
    assert "GOAL1" in plan and "BLOCKED1" not in plan


def test_closing_prices_use_aggregation_instead_of_window(plan_of):
    plan = plan_of(markets.market_consensus)
    assert "partial_max" in plan and "received_at" not in plan
    assert not re.search("Window|Cartesian|NestedLoop|SinglePartition", plan)


def test_feed_is_not_broadcast_even_when_files_are_small(plan_of):
    assert "Broadcast" not in plan_of(markets.compare_odds)


def test_latest_team_matches_use_partial_window_group_limit(plan_of):
    def build_fixture_features(spark, tables_dir):
        inputs = Inputs(spark, tables_dir)
        return fixture_features(inputs.fixture_prices(), inputs.usable())

    assert re.search(r"WindowGroupLimit .* Partial", plan_of(build_fixture_features))


def test_past_match_quotes_are_filtered_before_shuffle(plan_of):
    def select_fixture_bets(spark, tables_dir):
        inputs = Inputs(spark, tables_dir)
        return select_fixture_safe_bets(
            materialize(inputs.fixture_prices()), inputs.table("odds_quotes")
        )

    above_scan, _, scan = plan_of(select_fixture_bets).partition("FileScan")
    assert "GreaterThanOrEqual(match_id" in scan
    assert re.search(
        "BroadcastHashJoin .* LeftSemi", above_scan.rpartition("Exchange")[2]
    )


def test_state_changes_are_extracted_without_shuffle(plan_of):
    plan = plan_of(
        lambda spark, tables_dir: extract_state_changes(
            Inputs(spark, tables_dir).table("incidents")
        )
    )
    assert "Exchange" not in plan and "Aggregate" not in plan
