"""Tests for streaming jobs, including out-of-order input and restarts between micro-batches."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import timedelta

import pytest
from tests.builders import (
    KICKOFF,
    append_rows,
    make_bet_update,
    format_feed_timestamp,
    make_df,
    incident,
    make_quote,
)
from touchline.plans import live
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.tables import SchemaError


def delete_checkpoint_commit(folder, batch_id):
    """Delete a batch's checkpoint commit files to simulate a failure after its writes but before its commit."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (folder / "checkpoint/commits" / name).unlink()


def test_stream_raises_schema_error_on_missing_column(spark, tmp_path):
    make_df(spark, "incidents", [incident()]).drop("incident").write.parquet(
        str(tmp_path / "incidents.parquet")
    )
    with pytest.raises(SchemaError, match="incident should be string"):
        live.stream_match_table(spark, str(tmp_path))


def test_stream_with_trigger_interval_keeps_running_during_concurrent_reads(
    spark, tmp_path
):
    def wait_for_goals(expected):
        for _ in range(300):
            with suppress(FileNotFoundError):
                if (
                    KeyedTable.open(spark, str(tmp_path / "job/matches"))
                    .read()
                    .first()
                    .home_goals
                    == expected
                ):
                    return
            time.sleep(0.2)
        pytest.fail(f"The stored table never reached {expected} goals")

    append_rows(tmp_path, incidents=[incident()])
    original_conf = spark.conf.getAll
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            live.stream_match_table,
            spark,
            str(tmp_path),
            str(tmp_path / "job"),
            "1 second",
        )
        try:
            wait_for_goals(1)
            append_rows(tmp_path, incidents=[incident()])
            wait_for_goals(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 1
    assert spark.conf.getAll == original_conf


def test_late_row_merges_two_sessions_at_exact_twenty_minute_gap(spark, tmp_path):
    def append_and_run(*minutes):
        append_rows(
            tmp_path,
            incidents=[
                incident(
                    event_time=format_feed_timestamp(KICKOFF + timedelta(minutes=m))
                )
                for m in minutes
            ],
        )
        return sorted(
            row.n_rows
            for row in live.stream_feed_sessions(
                spark, str(tmp_path), str(tmp_path / "job")
            ).collect()
        )

    assert append_and_run(0, 40, 40) == [1, 2]
    assert append_and_run(20) == [4]


def test_best_odds_can_decrease_but_ignore_late_stale_quotes(spark, tmp_path):
    def append_and_run(*quotes):
        append_rows(tmp_path, odds_quotes=quotes)
        (best_quote,) = live.stream_best_odds(
            spark, str(tmp_path), str(tmp_path / "job")
        ).collect()
        return best_quote.bookmaker, best_quote.book_odds

    assert append_and_run(
        make_quote(1, 3.0), make_quote(2, 2.5, bookmaker="Birch")
    ) == ("Acorn", 3.0)
    assert append_and_run(make_quote(3, 1.5, minutes=-90)) == ("Acorn", 3.0)
    assert append_and_run(make_quote(4, 2.0, minutes=-30)) == ("Birch", 2.5)


def test_voiding_bet_deletes_its_exposure_row(spark, tmp_path):
    def append_and_run(update):
        append_rows(tmp_path, bet_updates=[update])
        return [
            (row.outcome, row.payout)
            for row in live.stream_bet_exposure(
                spark, str(tmp_path), str(tmp_path / "job")
            ).collect()
        ]

    append_rows(tmp_path, fixtures=[("AAA", 101, None, None, None)])
    assert append_and_run(make_bet_update(1, 7, "accepted", 0)) == [("H", 25)]
    assert append_and_run(make_bet_update(2, 7, "accepted", 1, outcome="D")) == [
        ("D", 25)
    ]
    assert append_and_run(make_bet_update(3, 7, "void", 2)) == []


def test_hot_key_quotes_are_distributed_across_all_partitions(spark, tmp_path):
    append_rows(
        tmp_path,
        incidents=[incident()],
        odds_quotes=[make_quote(n % 400, 2.0, minutes=1) for n in range(800)],
    )
    goal_quotes_df = live.stream_goal_quotes(
        spark, str(tmp_path), str(tmp_path / "job")
    )
    row_counts = [
        spark.read.parquet(path).count() for path in goal_quotes_df.inputFiles()
    ]
    assert sum(row_counts) == 400 and len(row_counts) == 4 and max(row_counts) < 200


def test_buffered_goals_use_little_disk_and_still_join_late_quotes(spark, tmp_path):
    job_dir = tmp_path / "job"
    append_rows(
        tmp_path,
        incidents=[incident(match_id=n) for n in range(3000)],
        odds_quotes=[make_quote(1, 2.0, minutes=1)],
    )
    assert live.stream_goal_quotes(spark, str(tmp_path), str(job_dir)).count() == 1
    assert (
        sum(path.stat().st_size for path in job_dir.rglob("*") if path.is_file())
        < 3000 * 100
    )

    late_goal = incident(
        "GOAL2", event_time=format_feed_timestamp(KICKOFF - timedelta(minutes=1))
    )
    append_rows(
        tmp_path,
        incidents=[incident(), late_goal],
        odds_quotes=[make_quote(2, 2.0, minutes=0, match_id=7)],
    )
    goal_quotes_df = live.stream_goal_quotes(spark, str(tmp_path), str(job_dir)).select(
        "quote_id", "incident", "lag_seconds"
    )
    assert sorted(goal_quotes_df.collect()) == [
        (1, "GOAL1", 60),
        (1, "GOAL2", 120),
        (2, "GOAL1", 0),
    ]
