"""Test data builders. All leagues, teams, bookmakers and models are fictional."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from touchline.sources.tables import SCHEMAS, to_ddl

KICKOFF = datetime(2020, 9, 19, 18, 0)
HEADER = (
    '"RBallID","HomeTeam","AwayTeam","Timestamp","Incident","IncidentNumber","Minute"'
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(8,2)": pa.decimal128(8, 2),
}
RESULTS_SCHEMA = {
    "league": "string",
    "match_id": "bigint",
    "home_team": "string",
    "away_team": "string",
    "season": "string",
    "kickoff_ts": "timestamp_ntz",
    "result": "string",
}


def _resolve_schema(schema: str | dict[str, str]) -> dict[str, str]:
    return SCHEMAS[schema] if isinstance(schema, str) else schema


def arrow_table(schema: str | dict[str, str], rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples; ``schema`` is an input table name or a column-to-type mapping."""
    columns = _resolve_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]),
    )


def make_df(spark, schema: str | dict[str, str], rows):
    return spark.createDataFrame(
        arrow_table(schema, rows), to_ddl(_resolve_schema(schema))
    )


def append_rows(tables_dir: Path, **tables) -> Path:
    """Append one Parquet file to each named input table."""
    for name, rows in tables.items():
        table_dir = tables_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(arrow_table(name, rows), table_dir / ".landing")
        (table_dir / ".landing").rename(part_path)
    return tables_dir


def format_feed_timestamp(timestamp: datetime) -> str:
    return timestamp.strftime("%m/%d/%Y %H:%M:%S")


def incident(code="GOAL1", **changes) -> dict:
    return {
        "league": "AAA",
        "match_id": 101,
        "home_team": "Northport",
        "away_team": "Eastvale",
        "event_time": format_feed_timestamp(KICKOFF),
        "incident": code,
        "incident_number": 17,
        "match_minute": 5,
        **changes,
    }


def result(match_id, season, home, away, outcome, league="AAA") -> dict:
    kickoff = datetime(int(season[:4]), 8, 2) + timedelta(hours=match_id)
    return dict(
        zip(RESULTS_SCHEMA, (league, match_id, home, away, season, kickoff, outcome))
    )


def make_quote(quote_id, book_odds, minutes=-60, **changes) -> dict:
    quoted_at = KICKOFF + timedelta(minutes=minutes)
    return {
        "quote_id": quote_id,
        "league": "AAA",
        "match_id": 101,
        "bookmaker": "Acorn",
        "outcome": "H",
        "book_odds": book_odds,
        "quoted_at": quoted_at,
        "received_at": quoted_at,
        **changes,
    }


def make_bet_update(update_id, bet_id, status, minutes, **changes) -> dict:
    return {
        "update_id": update_id,
        "bet_id": bet_id,
        "league": "AAA",
        "match_id": 101,
        "bookmaker": "Acorn",
        "outcome": "H",
        "stake": Decimal("10.00"),
        "taken_odds": Decimal("2.50"),
        "bet_status": status,
        "updated_at": KICKOFF + timedelta(minutes=minutes),
        **changes,
    }


def csv_line(row: dict) -> str:
    def format_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(
        format_field(row[name]) for name in SCHEMAS["incidents"] if name != "league"
    )


def csv_text(*rows: dict) -> str:
    return "".join(f"{line}\n" for line in (HEADER, *map(csv_line, rows)))


def make_match_file(path: str, text: str, day_offset: int = 0) -> dict:
    return {
        "file_path": path,
        "delivered_at": KICKOFF + timedelta(days=day_offset),
        "file_text": text,
    }


def write_files(data_dir: Path, files: dict[str, str]) -> str:
    for path, text in files.items():
        (data_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (data_dir / path).write_bytes(text.encode())
    return str(data_dir)
