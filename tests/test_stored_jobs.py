"""Tests for jobs that persist tables: reruns, late-arriving data and recovery from mid-run failures."""

from decimal import Decimal

import pytest

from tests.builders import make_bet_update, make_df
from tests.comparing import assert_same_rows, run_sql
from touchline.operators.bets import select_safe_bets
from touchline.plans import analysis, betting, markets, ratings
from touchline.plans.inputs import Inputs
from touchline.sources.filesystem import FileSystem


def test_season_ratings_resume_after_failure_regardless_of_cutoff(
    spark, awkward_dir, tmp_path, stop_at_commit
):
    def run(cutoff_season):
        return ratings.resume_season_ratings(
            spark,
            str(awkward_dir),
            output_dir=str(tmp_path),
            first_run_until=cutoff_season,
        )

    with stop_at_commit("season_ratings/000000000001"):
        run("2018-2019")
    for cutoff_season in ("2022-2023", "2018-2019"):
        assert_same_rows(
            run(cutoff_season), run_sql("resume_season_ratings", awkward_dir)
        )


def test_league_report_writes_all_tables(spark, awkward_dir, tmp_path):
    analysis.league_analysis_report(spark, str(awkward_dir), output_dir=str(tmp_path))
    for name in (
        "league_trends",
        "seasonal_patterns",
        "team_performance",
        "home_away_split",
        "team_form",
    ):
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)), run_sql(name, awkward_dir)
        )


def test_ledger_keeps_latest_state_after_late_duplicate_and_failed_loads(
    spark, tmp_path, stop_at_commit
):
    def load(*updates):
        (bet,) = betting.load_bet_updates(
            make_df(spark, "bet_updates", updates), str(tmp_path)
        ).collect()
        return bet.update_id, bet.bet_status, bet.stake, bet.updates

    requested = make_bet_update(9, 1, "requested", 0)
    voided = make_bet_update(2, 1, "void", 5, stake=None)
    assert load(voided, voided) == (2, "void", None, 1)
    with stop_at_commit("/ledger/"):
        load(requested)
    assert load(requested) == load(requested) == (2, "void", None, 2)


def test_rerun_does_not_duplicate_orders(spark, awkward_dir, tmp_path):
    initial_orders = betting.queue_bet_orders(
        spark, str(awkward_dir), str(tmp_path), rules=["value"], stake=2.5
    ).collect()
    assert {(row.bet_rule, row.stake) for row in initial_orders} == {
        ("value", Decimal("2.50"))
    }
    orders_df = betting.queue_bet_orders(spark, str(awkward_dir), str(tmp_path))
    assert sorted(orders_df.filter("bet_rule = 'value'").collect()) == sorted(
        initial_orders
    )
    assert_same_rows(
        orders_df.drop("stake"),
        run_sql("queue_bet_orders", awkward_dir).drop_columns("stake"),
    )


def test_every_quote_is_either_valid_or_quarantined(spark, awkward_dir, tmp_path):
    betting.find_safe_bets(spark, str(awkward_dir), output_dir=str(tmp_path))
    quarantined_ids = {
        row.quote_id
        for row in spark.read.parquet(str(tmp_path / "quarantine/quotes")).collect()
    }
    valid_ids = set(run_sql("valid_quotes", awkward_dir)["quote_id"].to_pylist())
    assert (
        quarantined_ids
        == {
            row.quote_id
            for row in Inputs(spark, str(awkward_dir)).table("odds_quotes").collect()
        }
        - valid_ids
    )


@pytest.mark.parametrize(
    "job, report",
    [
        (markets.backtest_roi, "backtest_roi.csv"),
        (betting.betting_performance_report, "betting_performance.csv"),
    ],
)
def test_csv_report_matches_job_result(spark, awkward_dir, tmp_path, job, report):
    result_df = job(spark, str(awkward_dir), output_dir=str(tmp_path))
    assert_same_rows(
        spark.read.csv(
            str(tmp_path / report), result_df.schema, header=True, enforceSchema=False
        ),
        result_df,
    )


def test_safe_bet_threshold_is_inclusive_despite_floating_point_error(spark):
    odds_df = make_df(
        spark,
        {"model_odds": "double", "book_odds": "double"},
        [(3.0, 3.3), (3.3, 3.0), (2.0, 2.1)],
    )
    assert list(map(tuple, select_safe_bets(odds_df).collect())) == [
        (3.0, 3.3, "value"),
        (3.3, 3.0, "as_written"),
    ]
    assert select_safe_bets(odds_df, 1.05, ["value"]).count() == 2
    for threshold, rules in ((1.0, ["value"]), (1.1, ["hunch"])):
        with pytest.raises(ValueError):
            select_safe_bets(odds_df, threshold, rules)
