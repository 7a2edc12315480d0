"""Test that incrementally loaded tables match a full rebuild as new incidents and deliveries arrive."""

import shutil
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    KICKOFF,
    append_rows,
    make_bet_update,
    csv_text,
    incident,
    make_match_file,
    make_quote,
    write_files,
)
from touchline.plans import cycle, ratings
from touchline.plans.inputs import MATCH_TABLE_SETTING, Inputs

NEXT_SEASON = "09/19/2022 18:00:00"


def test_cycle_resettles_bets_without_duplicating_orders(spark, tmp_path, configure):
    corrected = incident("GOAL2")
    annulled = incident(match_id=102, match_minute=0)
    tables_dir = append_rows(
        tmp_path / "tables",
        incidents=[incident(match_id=match_id) for match_id in (101, 102, 103)]
        + [{"league": "IDLE"}],
        match_files=[make_match_file("AAA/a.csv", csv_text(corrected, annulled))],
        fixtures=[
            ("BBB", 200, "X", "Y", KICKOFF + timedelta(days=1)),
            ("CCC", 201, None, None, None),
        ],
        odds_quotes=[
            make_quote(1, 3.0, league="BBB", match_id=200),
            make_quote(2, 2.0, league="BBB", match_id=200, outcome="A"),
        ],
        bet_updates=[
            make_bet_update(n, n, "accepted", 0, match_id=n)
            for n in (101, 102, 103, 104)
        ],
    )

    def run_cycle(delivery_dir=None):
        return sorted(
            cycle.delivery_to_orders(
                spark, str(tables_dir), delivery_dir, str(tmp_path / "store")
            ).collect()
        )

    zero_metrics = (0, 0, 0, 0, 0, 0.0, 0, Decimal(0), 0, Decimal(0))
    assert run_cycle() == [
        ("AAA", 2, 2, 0, 0, 0, 0.0, 2, Decimal(5), 2, Decimal(-40)),
        ("BBB", 0, 0, 1, 1, 1, pytest.approx(0.41941046), *zero_metrics[6:]),
        ("CCC", *zero_metrics),
        ("IDLE", *zero_metrics),
    ]
    second_run = run_cycle(
        write_files(
            tmp_path / "delivery", {"AAA/_b.csv": csv_text(incident(match_id=104))}
        )
    )
    assert second_run[0] == ("AAA", 3, 3, 0, 0, 0, 0.0, 3, Decimal(20), 3, Decimal(-25))
    assert second_run[1][:6] == ("BBB", 0, 0, 1, 1, 1)
    configure(MATCH_TABLE_SETTING, tmp_path / "store/matches")
    results_df = Inputs(spark, "nowhere").matches().select("match_id", "result")
    assert sorted(results_df.collect()) == [(101, "A"), (103, "H"), (104, "H")]
