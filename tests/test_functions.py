import csv
import io
import re
from datetime import datetime

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from tests.builders import make_df
from touchline.functions import elo
from touchline.functions.csv import is_well_quoted, split_fields, unquote
from touchline.functions.outcomes import (
    brier,
    most_likely_outcome,
    log_loss,
    probability_columns,
)
from touchline.functions.time import (
    time_bucket,
    parse_event_time,
    season_label,
    seconds_between,
)

few_examples = settings(
    max_examples=8,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def evaluate_columns(spark, schema, rows, *columns):
    return [
        tuple(row) for row in make_df(spark, schema, rows).select(*columns).collect()
    ]


def reference_parse_time(text):
    if text is None or not re.fullmatch(
        r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d", text, re.ASCII
    ):
        return None
    month, day, year, hour, minute, second = map(int, re.split("[/ :]", text))
    try:
        return datetime(year, month, day, hour, minute, second)
    except ValueError:
        return None


def parse_times_with_spark(spark, texts):
    df = make_df(spark, {"text": "string"}, [(text,) for text in texts])
    return df.select(parse_event_time(col("text"))).toArrow().column(0).to_pylist()


def test_parses_month_first_timestamps_with_optional_padding(spark):
    assert (
        parse_times_with_spark(spark, ["02/03/2021 09:00:00", "2/3/2021 9:00:00"])
        == [datetime(2021, 2, 3, 9)] * 2
    )


def test_parses_timestamp_in_dst_gap(spark):
    assert parse_times_with_spark(spark, ["03/14/2021 02:30:00"]) == [
        datetime(2021, 3, 14, 2, 30)
    ]


def test_time_differences_ignore_daylight_saving(spark):
    start, end = col("start"), col("end")
    rows = [(datetime(2021, 3, 14, 1, 59), datetime(2021, 3, 14, 2, 1, 0, 250_000))]
    columns = seconds_between(end, start), time_bucket(end, 60) - time_bucket(start, 60)
    assert evaluate_columns(
        spark, {"start": "timestamp_ntz", "end": "timestamp_ntz"}, rows, *columns
    ) == [(-120.25, 2)]


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        *(
            None,
            "",
            "junk",
            "02/29/2021 10:00:00",
            "13/01/2021 10:00:00",
            "01/01/2021 24:00:00",
            "01/01/2021 23:59:60",
        ),
        *(
            "01/01/0000 10:00:00",
            "01/01/2021",
            " 01/01/2021 10:00:00",
            "01/01/2021 10:00:00\n",
            "01/01/2021 10:0:00",
        ),
        *(
            "01/01/2021 10:00:00Z",
            "01/01/2021 10:00:00.5",
            "2021-01-01 10:00:00",
            "٠١/01/2021 10:00:00",
        ),
    ]
    assert parse_times_with_spark(spark, texts) == [None] * len(texts)


def _padded_numbers(top):
    return st.builds(
        lambda value, width: str(value).zfill(width),
        st.integers(0, top),
        st.sampled_from([1, 2, 2, 2]),
    )


_TIMESTAMP_LIKE_STRINGS = st.builds(
    "{}/{}/{} {}:{}:{}".format,
    _padded_numbers(13),
    _padded_numbers(32),
    st.integers(990, 2100),
    *map(_padded_numbers, (25, 60, 60)),
)


@few_examples
@given(st.lists(_TIMESTAMP_LIKE_STRINGS, min_size=60, max_size=60))
def test_time_parsing_matches_python_reference(spark, texts):
    assert parse_times_with_spark(spark, texts) == [
        reference_parse_time(text) for text in texts
    ]


def test_season_starts_on_august_first(spark):
    timestamps = [
        datetime(year, *rest)
        for year in (2020, 2021)
        for rest in ((7, 31, 23, 59, 59), (8, 1), (12, 31))
    ]
    labels = evaluate_columns(
        spark,
        {"at": "timestamp_ntz"},
        [(ts,) for ts in timestamps],
        season_label(col("at")),
    )
    assert [label for (label,) in labels] == ["2019-2020"] + ["2020-2021"] * 3 + [
        "2021-2022"
    ] * 2


@pytest.mark.parametrize(
    "home, away, expected, shifts, probabilities",
    [
        (
            1500,
            1500,
            0.613137,
            (11.605895, -3.394105, -18.394105),
            (0.473137, 0.280000, 0.246863),
        ),
        (
            1420,
            1500,
            0.500000,
            (15.000000, 0.000000, -15.000000),
            (0.385378, 0.229245, 0.385378),
        ),
        (
            1400,
            1600,
            0.333861,
            (19.984183, 4.984183, -10.015817),
            (0.248946, 0.169829, 0.581225),
        ),
        (
            1750,
            1250,
            0.965734,
            (1.027967, -13.972033, -28.972033),
            (0.925624, 0.080221, -0.005845),
        ),
        (
            1100,
            1900,
            0.015602,
            (29.531950, 14.531950, -0.468050),
            (-0.003345, 0.037894, 0.965451),
        ),
    ],
)
def test_elo_formulas(spark, home, away, expected, shifts, probabilities):
    home_elo = lit(float(home))
    away_elo = lit(float(away))
    columns = [
        elo.expected_score(home_elo, away_elo),
        *elo.outcome_probabilities(home_elo, away_elo),
        *elo.elo_update(home_elo, away_elo, col("r")).values(),
    ]
    for row, shift in zip(
        evaluate_columns(spark, {"r": "string"}, ["H", "D", "A"], *columns),
        shifts,
        strict=True,
    ):
        assert row == pytest.approx(
            (expected, *probabilities, home + shift, away - shift), abs=1e-6
        )


def test_fair_odds_preserve_sign_and_are_null_for_zero_probability(spark):
    odds = evaluate_columns(
        spark, {"p": "double"}, [(0.25,), (-0.5,), (0.0,)], elo.fair_odds(col("p"))
    )
    assert odds == [(4.0,), (-2.0,), (None,)]


def test_rejects_invalid_elo_params():
    with pytest.raises(ValueError, match="regression"):
        elo.EloParams(regression=1.5)


def test_forecast_metrics_and_tie_breaking(spark):
    schema = {
        "p_home": "double",
        "p_draw": "double",
        "p_away": "double",
        "result": "string",
    }
    forecast = probability_columns()
    result = col("result")
    rows = [(0.4, 0.4, 0.2, "D"), (0.2, 0.4, 0.4, "H"), (0.0, 0.0, 1.0, "H")]
    predicted, brier_scores, log_losses = zip(
        *evaluate_columns(
            spark,
            schema,
            rows,
            most_likely_outcome(forecast),
            brier(forecast, result),
            log_loss(forecast, result),
        )
    )
    assert predicted == ("H", "D", "A")
    assert brier_scores == pytest.approx((0.56, 0.96, 2.0))
    assert log_losses == pytest.approx((0.916291, 1.609438, 34.538776))


@few_examples
@given(
    st.lists(
        st.lists(st.text('ab ,"é\\', max_size=6), min_size=2, max_size=5),
        min_size=30,
        max_size=30,
    ),
    st.booleans(),
)
def test_split_and_unquote_round_trip_csv_records(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    fields = split_fields(col("line"))
    lines = [(line,) for line in buffer.getvalue().splitlines()]
    actual = evaluate_columns(
        spark,
        {"line": "string"},
        lines,
        transform(fields, unquote),
        is_well_quoted(col("line"), fields),
    )
    assert actual == [([value or None for value in record], True) for record in records]


def test_long_csv_field_is_not_truncated(spark):
    long_value = 'say "hi", ' * 50_000
    line = '1,"' + long_value.replace('"', '""') + '"'
    assert evaluate_columns(
        spark, {"line": "string"}, [(line,)], unquote(split_fields(col("line"))[1])
    ) == [(long_value,)]
