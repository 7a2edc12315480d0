"""Compare each job that can be expressed in SQL with its reference query in DuckDB."""

import pytest

from tests.builders import append_rows
from touchline.cli import discover_table_jobs
from touchline.session import map_concurrently
from touchline.sources.tables import SCHEMAS

JOBS = discover_table_jobs()

# Jobs with a skew-handling path for groups too large for one task, mapped to a group limit that triggers it.
SPLITTING_JOBS = {
    "match_order": 10,
    "seed_rating": 2,
    "rating_pools": 5,
    "team_performance": 3,
    "score_progression": 3,
    "possession_and_injuries": 3,
    "team_form": 3,
    "schedule_context": 3,
    "head_to_head": 3,
    "probability_summary": 20,
    "closing_odds": 2,
    "bookmaker_margins": 3,
    "backtest_bets": 20,
    "backtest_roi": 20,
    "bankroll_backtest": 10,
    "priced_matches": 5,
    "warm_start_ratings": 5,
    "prematch_features": 5,
    "compare_in_play_odds": 4,
    "stale_prices": 4,
    "bet_slippage": 2,
    "build_match_store": 30,
    "odds_band_returns": 30,
    "goal_threat_features": 4,
    "feature_drift": 40,
}


def test_every_job_returns_no_rows_for_empty_tables(spark, tmp_path):
    append_rows(tmp_path, **{table: [] for table in SCHEMAS})
    row_counts = map_concurrently(
        spark, lambda job: job(spark, str(tmp_path)).toArrow().num_rows, JOBS.values()
    )
    assert dict(zip(JOBS, row_counts)) == dict.fromkeys(JOBS, 0)
