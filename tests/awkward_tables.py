"""A small synthetic dataset with a higher density of edge cases than any real feed.

The data is deliberately dirty: ties, nulls, duplicates, teams playing themselves, extreme ratings,
malformed CSV lines, and key skew from one hot league, match and price line.
"""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.builders import (
    HEADER,
    append_rows,
    csv_line,
    csv_text,
    format_feed_timestamp,
    make_match_file,
)

LEAGUES = ["HOT", "HOT", "HOT", "007", "a b+c%"]
TEAMS_BY_DIVISION = [
    ["Ash", "ash", "Élan", 'The "Reds", FC'],
    ["Zed", "Ｚed", "\U0001f600 City", " Pad "],
]
INCIDENT_CODES = [
    stem + side
    for stem in ("GOAL", "GOAL", "CR", "SHG", "F", "BOX", "PRESS", "PHYSIO", "SHW")
    for side in "12"
]
EDGE_CASE_CODES = [
    "goal1",
    " CR2 ",
    "VERIFIED_GOAL1",
    "Match called off",
    "ſHG1",
    "",
    "CR1\t",
]
INVALID_TIMESTAMPS = [
    "",
    "pending",
    "02/30/2021 10:00:00",
    "1/1/2021 24:00:00",
    " 1/1/2021 10:00:00",
    "1/1/21 10:00:00",
]
OUTCOMES = ["H", "D", "A"] * 8 + ["h", "X"]
BOOKMAKERS = ["Acorn", "acorn", "Birch"]
MODELS = ["amber", "basalt", "cedar", "dune"]
FORECASTS = [
    (0.5, 0.3, 0.2),
    (0.4, 0.4, 0.2),
    (0.3, 0.35, 0.35),
    (0.0, 0.0, 1.0),
    (0.55, 0.25, 0.2),
    (0.15, 0.2, 0.65),
]
INVALID_FORECASTS = [
    (50.0, 30.0, 20.0),
    (math.nan, 0.5, 0.5),
    (-0.1, 0.6, 0.5),
    (0.5, 0.3, 0.3),
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> Path:
    return append_rows(folder, **generate_edge_case_tables(seed))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    played = [
        _random_match(rng, match_id, rng.choice([2018, 2021, 2023]))
        for match_id in rng.sample(range(-5, 400), 150)
    ]
    played += [{**played[1], "league": "TWIN"}, {**played[2], "home_team": "Respelt"}]
    played += [
        {
            **played[4],
            "league": "HOT",
            "match_id": 450,
            "home_team": "E\u0301LAN",
            "away_team": "Pad",
        }
    ]
    played += [{**played[3], "match_id": 2**40, "at": datetime(2022, 7, 31, 23, 30)}]
    upcoming = [
        _random_match(rng, match_id, rng.choice([2023, 2025]))
        for match_id in range(1000, 1030)
    ]
    for fixture in upcoming[:12]:
        fixture[rng.choice(["home_team", "away_team"])] = f"New {rng.randrange(8)}"
    upcoming.append({**upcoming[0], "league": "FRESH", "match_id": 2000})
    skewed_matches = played + upcoming + [played[0]] * 60 + [upcoming[-2]] * 20

    incidents = [
        row for match in played for row in _random_incidents(rng, match, 14)
    ] + _random_incidents(rng, played[0], 900)
    fixtures = [{**match, "scheduled_at": match["at"]} for match in upcoming]
    teams = sorted(
        {(match["league"], match["home_team"]) for match in played}
        | {("IDLE", "Solo"), ("HOT", "Unused")}
    )
    ratings = [900.0, 1400.0, 1525.5, 1650.0, 2300.0, 1500.0, None, math.nan, math.inf]
    return {
        "incidents": _corrupt_rows(rng, incidents, {"league"}) + [incidents[0]] * 300,
        "match_files": _random_match_files(rng, played),
        "odds_quotes": _corrupt_rows(
            rng,
            [_random_quote(rng, n, skewed_matches) for n in range(4000)],
            {"quote_id", "received_at"},
        ),
        "fixtures": [
            _inject_nulls(rng, row, {"league", "match_id"}) for row in fixtures
        ],
        "forecasts": _corrupt_rows(
            rng,
            [_random_forecast(rng, n, skewed_matches) for n in range(2500)],
            {"forecast_id", "model_name"},
        ),
        "model_weights": [
            {"model_name": name, "weight": weight}
            for name, weight in zip(MODELS + ["elm"], [3.0, 1.0, 0.5, math.nan, 2.0])
        ],
        "imported_ratings": [
            {"league": league, "team": team, "rating": rng.choice(ratings)}
            for league, team in teams
        ],
        "bet_updates": _corrupt_rows(
            rng,
            [_random_bet_update(rng, n, skewed_matches) for n in range(900)],
            {"update_id", "bet_id", "updated_at"},
        ),
    }


def _inject_nulls(rng: random.Random, row: dict, non_null_columns: set[str]) -> dict:
    return {
        name: value if name in non_null_columns or rng.random() > 0.02 else None
        for name, value in row.items()
    }


def _corrupt_rows(
    rng: random.Random, rows: list[dict], non_null_columns: set[str]
) -> list[dict]:
    rows = [_inject_nulls(rng, row, non_null_columns) for row in rows]
    rows += rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_match(rng: random.Random, match_id: int, year: int) -> dict:
    teams = rng.choice(TEAMS_BY_DIVISION) + [f"Promoted {year}"] * (rng.random() < 0.1)
    home, away = rng.sample(teams, 2)
    return {
        "league": rng.choice(LEAGUES),
        "match_id": match_id,
        "home_team": home,
        "away_team": home if rng.random() < 0.06 else away,
        "at": datetime(year, 9, 1, 15) + timedelta(days=7 * rng.randrange(8)),
    }


def _random_incidents(rng: random.Random, match: dict, count: int) -> list[dict]:
    rows = [
        {
            **match,
            "event_time": format_feed_timestamp(match["at"]),
            "incident": "Begin",
            "incident_number": 0,
            "match_minute": 1,
        }
    ]
    for _ in range(count):
        minute = rng.choice([-1, 0, 1, 1, 2, 15, 16, 21, 45, 46, 66, 75, 76, 95])
        event_ts = match["at"] + timedelta(
            minutes=minute, seconds=rng.choice([0, 0, 1, 30])
        )
        unpadded_ts = f"{event_ts.month}/{event_ts.day}/{event_ts.year} {event_ts.hour}:{event_ts:%M:%S}"
        rows.append(
            {
                **match,
                "event_time": rng.choice(
                    INVALID_TIMESTAMPS
                    if rng.random() < 0.04
                    else [format_feed_timestamp(event_ts), unpadded_ts]
                ),
                "incident": rng.choice(
                    EDGE_CASE_CODES if rng.random() < 0.08 else INCIDENT_CODES
                ),
                "incident_number": (
                    rng.choice([-3, 2**31 - 1])
                    if rng.random() < 0.01
                    else rng.randrange(70)
                ),
                "match_minute": minute,
            }
        )
    return rows


def _random_match_files(rng: random.Random, played: list[dict]) -> list[dict]:
    delivered_matches = rng.sample(played, 6) + [
        _random_match(rng, match_id, 2021) for match_id in range(500, 540)
    ]
    files = [
        make_match_file(
            f"{match['league']}/Cup {n}.csv",
            csv_text(*_random_incidents(rng, match, 6)),
            rng.randrange(2),
        )
        for n, match in enumerate(delivered_matches + delivered_matches[:8])
    ]
    annulled_row = {**_random_incidents(rng, played[5], 0)[0], "match_minute": 0}
    malformed_lines = [
        '1,"open,x',
        "1,a,b,c,d,1,2,3",
        "1,a,b,c,d,1,45+2",
        "1,a,b,c,d,2147483648,1",
        " 1,a",
        '1,"a"b',
        HEADER,
    ]
    valid_lines = ["7,a", ',"",b', '+8,in"side,"x""y",,,-1,"3"', ",,,,,,"]
    return files + [
        make_match_file(
            f"{annulled_row['league']}/annulled.csv", csv_text(annulled_row), 5
        ),
        make_match_file(
            "HOT/_draft: [1] 50%.csv",
            "﻿\r\n" + "\r\n".join([HEADER, *malformed_lines, "", *valid_lines]),
        ),
        make_match_file(
            "HOT/reordered.csv", "Minute,Desk,RBallID,Incident\n3,d,9,GOAL2\n"
        ),
        make_match_file("HOT/z copy.csv", files[0]["file_text"]),
        make_match_file("EMPTY/nothing.csv", ""),
        make_match_file("EMPTY/header.csv", HEADER),
        *(
            make_match_file(path, HEADER + "\n" + csv_line(annulled_row))
            for path in ("HOT/a.txt", "HOT/old/a.csv", "a.csv", "HOT/a.CSV")
        ),
    ]


def _random_quote(rng: random.Random, quote_id: int, matches: list[dict]) -> dict:
    match = rng.choice(matches)
    quoted_at = match["at"] + timedelta(
        seconds=rng.choice([-86400, -3600, -3600, -60, -0.5, 0, 60, 180, 180.25, 960])
    )
    odds = (
        [1.0, 0.0, -2.0, math.nan, math.inf]
        if rng.random() < 0.04
        else [1.5, 2.0, 2.2, 3.0, 3.3, 4.5, 7.25]
    )
    return {
        **match,
        "quote_id": quote_id,
        "bookmaker": rng.choice(BOOKMAKERS),
        "outcome": rng.choice(OUTCOMES),
        "book_odds": rng.choice(odds),
        "quoted_at": quoted_at,
        "received_at": quoted_at + timedelta(seconds=rng.randrange(-5, 500)),
    }


def _random_forecast(rng: random.Random, forecast_id: int, matches: list[dict]) -> dict:
    match = rng.choice(matches)
    probabilities = rng.choice(INVALID_FORECASTS if rng.random() < 0.1 else FORECASTS)
    return {
        **match,
        **dict(zip(("p_home", "p_draw", "p_away"), probabilities)),
        "forecast_id": forecast_id,
        "model_name": rng.choice(MODELS),
        "issued_at": match["at"] + timedelta(hours=rng.choice([-24, -1, -1, 0, 1])),
    }


def _random_bet_update(rng: random.Random, update_id: int, matches: list[dict]) -> dict:
    return {
        **rng.choice(matches),
        "update_id": update_id,
        "bet_id": 0 if rng.random() < 0.3 else rng.randrange(400),
        "bookmaker": rng.choice(BOOKMAKERS),
        "outcome": rng.choice(OUTCOMES),
        "stake": Decimal(
            rng.choice(
                ["10.00", "0.05", "25.50", "9999999999.99", "3.33", "0.00", "-5.00"]
            )
        ),
        "taken_odds": Decimal(
            rng.choice(["2.20", "3.30", "1.01", "999999.99", "4.50", "1.00"])
        ),
        "bet_status": rng.choice(
            ["accepted"] * 5 + ["requested", "rejected", "void", "ACCEPTED"]
        ),
        "updated_at": datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(3)),
    }
