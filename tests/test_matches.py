import unicodedata

import pytest

from tests.builders import KICKOFF, append_rows, make_df, incident, make_quote
from touchline.functions.incidents import COUNTER_CODES
from touchline.operators.matches import match_table, filter_usable_matches
from touchline.sources.tables import SchemaError, validate_schema, read_table


def collect_matches(spark, *rows):
    return (
        match_table(make_df(spark, "incidents", rows))
        .orderBy("match_id", "season")
        .collect()
    )


def test_each_incident_code_increments_its_own_counter(spark):
    code_prefixes = "GOAL CR SHG F O PEN BLOCKED GK SHB TI SHW".split()
    counter_names = (
        "goals corners shots_on_target fouls offsides penalties shots_blocked goal_kicks shots_off_target throw_ins "
        "shots_woodwork"
    ).split()
    codes = [prefix + side for prefix in code_prefixes for side in "12"]
    (match,) = collect_matches(
        spark,
        *(incident(code) for count, code in enumerate(codes, 1) for _ in range(count)),
    )
    assert [
        match[f"{side}_{name}"] for name in counter_names for side in ("home", "away")
    ] == list(range(1, 23))
    assert (match.season, match.result) == ("2020-2021", "A")


def test_excludes_match_that_never_kicked_off(spark):
    assert (
        collect_matches(
            spark, *(incident(match_minute=minute) for minute in (0, -1, None))
        )
        == []
    )


def test_counters_require_exact_incident_codes(spark):
    (match,) = collect_matches(
        spark, *map(incident, ["VERIFIED_GOAL1", "MAYBE_CR1", "goal1", "GOAL1 ", None])
    )
    assert {match[name] for name in COUNTER_CODES} == {0}
    assert match.result == "D"


def test_abandoned_match_result_uses_last_score(spark):
    assert (
        collect_matches(spark, incident("GOAL2"), incident("Match called off"))[
            0
        ].result
        == "A"
    )


def test_match_spanning_season_boundary_is_split_and_unusable(spark):
    rows = [
        incident(event_time="07/31/2021 23:59:59"),
        incident(event_time="08/01/2021 00:00:00"),
    ]
    assert [match.season for match in collect_matches(spark, *rows)] == [
        "2020-2021",
        "2021-2022",
    ]
    assert (
        filter_usable_matches(match_table(make_df(spark, "incidents", rows))).count()
        == 0
    )


def test_schema_error_lists_missing_and_mistyped_columns(spark):
    invalid_df = (
        make_df(spark, "incidents", [])
        .drop("incident", "match_id")
        .withColumnRenamed("event_time", "match_id")
    )
    with pytest.raises(
        SchemaError,
        match="match_id should be bigint but is string.*incident should be string but is missing",
    ):
        validate_schema(invalid_df, "incidents")


def test_read_table_preserves_timestamp_ntz_when_inference_is_disabled(
    spark, tmp_path, configure
):
    configure("spark.sql.parquet.inferTimestampNTZ.enabled", False)
    append_rows(tmp_path, odds_quotes=[make_quote(1, 2.0, minutes=0)])
    assert read_table(spark, str(tmp_path), "odds_quotes").toArrow()[
        "quoted_at"
    ].to_pylist() == [KICKOFF]
