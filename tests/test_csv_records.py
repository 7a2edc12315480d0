"""Tests for large combined CSV files with quoted line breaks. The corrupt records are synthetic."""

import bz2
import gzip
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import settings

from tests.builders import csv_line, make_df, incident
from tests.comparing import assert_same_rows
from touchline.sources.sinks import OPEN_PARQUET_FILES, write_by_league


def parse_record_at(text, pos):
    """Parse the record at ``pos`` character by character. Return its fields and end offset, or None if malformed."""
    fields = []
    while True:
        value = ""
        if text.startswith('"', pos):
            pos += 1
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos >= len(text):
                    return None
                value = value + text[pos]
                pos = pos + 1 + (text[pos] == '"')
            pos += 1
        else:
            while pos < len(text) and not text.startswith(
                (",", '"', "\n", "\r\n"), pos
            ):
                value, pos = value + text[pos], pos + 1
        fields.append(value)
        if pos == len(text) or text.startswith(("\n", "\r\n"), pos):
            return fields, text.find("\n", pos) + 1 or pos
        if text[pos] != ",":
            return None
        pos += 1


def parse_sequentially(text, is_valid):
    """Yield ``(raw text, fields)`` for each valid record and ``(raw text, None)`` for each remaining line."""
    pos = 0
    while pos < len(text):
        fields, end = parse_record_at(text, pos) or (None, 0)
        if fields is None or not is_valid(fields):
            fields = None
            end = text.find("\n", pos) + 1 or len(text)
        yield re.sub(r"\r?\n\Z", "", text[pos:end]), fields
        pos = end


def reference_recovered_rows(text):
    int_limits = {0: 2**63, 5: 2**31, 6: 2**31}

    def is_nullable_int(field, limit):
        return not field or (
            re.fullmatch("[+-]?[0-9]+", field) and -limit <= int(field) < limit
        )

    def is_valid(fields):
        return len(fields) == 7 and all(
            is_nullable_int(fields[index], limit) for index, limit in int_limits.items()
        )

    for line, fields in parse_sequentially(text, is_valid):
        values = [
            (int(raw) if n in int_limits else raw) if raw else None
            for n, raw in enumerate(fields or [""] * 7)
        ]
        yield "AAA", *values, None if fields else line


def make_corrupt_csv_body(n_records, seed=0):
    rng = random.Random(seed)
    field_values = [
        "GOAL1",
        "two\nlines",
        'a "b"\r\n\n,c',
        "\n",
        "",
        None,
        '1,"x"\n2,A,B,t,F1,1,1\n"',
        "é\n" * 40,
    ]
    corrupt_lines = [
        '7,"cut',
        ',"cut',
        "",
        "1,2",
        '1,a"b,c,d,e,1,1',
        '1,"a"b,c,d,e,1,1',
        '1,"a\nb",c,d,e,2147483648,1',
    ]
    corrupt_lines += [
        '1,"a\nb",c',
        "1,a,b,c,d,1.0,1",
        '",c,d,e,1,1',
        '"',
        '-09223372036854775808,"a\nb",c,d,e,"+1",',
    ]
    valid_lines = (
        csv_line(incident(rng.choice(field_values), match_id=n))
        for n in range(n_records)
    )
    return "".join(
        (rng.choice(corrupt_lines) if rng.random() < 0.3 else line)
        + rng.choice(["\n", "\r\n"])
        for line in valid_lines
    )


def test_imported_rows_are_written_by_league_without_a_shuffle(
    spark, tmp_path, count_jobs
):
    df = make_df(
        spark,
        "incidents",
        [incident(league=f"L{n}") for n in range(OPEN_PARQUET_FILES + 2)],
    ).coalesce(1)
    assert (
        count_jobs(
            lambda: write_by_league(df.limit(3), str(tmp_path / "few"), clustered=True)
        )
        == 1
    )
    assert_same_rows(write_by_league(df, str(tmp_path / "many"), clustered=True), df)
