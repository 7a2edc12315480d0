import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import KICKOFF, format_feed_timestamp, make_df, incident, make_quote
from touchline.operators.as_of import as_of_join
from touchline.operators.in_play_odds import (
    compare_in_play_odds,
    select_in_play_bets,
    compute_roi_by_phase,
)
from touchline.operators.matches import match_table, filter_usable_matches
from touchline.operators.stale_prices import find_stale_prices, compute_repricing_speed


@pytest.mark.parametrize(
    ("inclusive", "group_limit"), [(True, 10_000), (True, 50), (False, 50)]
)
def test_as_of_join_matches_nested_loop_with_skewed_key(
    spark, limit_groups, inclusive, group_limit
):
    limit_groups(group_limit)
    rng = random.Random(0)

    def sample_key_and_time():
        return rng.choice(["hot"] * 12 + ["a", "b", None]), rng.choice(
            [*range(30), *[15] * 30, None]
        )

    rows = [(*sample_key_and_time(), n % 700) for n in range(900)] + [
        ("unlogged", 5, 0)
    ] * 2
    events = [
        (
            *sample_key_and_time(),
            rng.randrange(9),
            rng.choice([None, *range(999)]),
            rng.choice("xyz"),
        )
        for _ in range(900)
    ]

    def compute_expected(key, time):
        same_key = [
            event
            for event in events
            if None not in (key, time, event[1]) and event[0] == key
        ]
        preceding = [event for event in same_key if event[1] < time + inclusive]
        peaks = [event[3] for event in preceding if event[3] is not None]
        notes = [(event[1], event[4]) for event in preceding]
        return (
            sum(event[2] for event in preceding),
            max(peaks, default=None),
            max(notes, default=(0, None))[1],
        )

    schema = {"key": "string", "time": "int"}
    input_dfs = (
        make_df(spark, schema | {"id": "int"}, rows),
        make_df(
            spark, schema | {"amount": "int", "peak": "int", "note": "string"}, events
        ),
    )
    actual = as_of_join(
        *input_dfs, ["key"], "time", ["amount"], ["peak"], ["note"], inclusive
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        ((*row, *compute_expected(*row[:2])) for row in rows), key=repr
    )


@pytest.mark.parametrize(
    "forward, inclusive, limit",
    [(True, True, 50), (True, False, 10_000), (False, True, 50)],
)
def test_nearest_event_within_tolerance_matches_nested_loop(
    spark, limit_groups, forward, inclusive, limit
):
    limit_groups(limit)
    rng, sign = random.Random(1), 1 if forward else -1

    def sample_key_and_time(step):
        return rng.choice(["hot"] * 12 + ["a", None]), rng.choice(
            [*range(0, 300, step), *[150] * 9, None]
        )

    rows = [(*sample_key_and_time(1), n) for n in range(900)]
    events = [(*sample_key_and_time(10), rng.choice("xyz")) for _ in range(400)]

    def compute_expected(key, time):
        same_key = [
            event[1:]
            for event in events
            if None not in (key, time, event[1]) and event[0] == key
        ]
        within_tolerance = [
            event
            for event in same_key
            if (not inclusive) <= sign * (event[0] - time) <= 4
        ]
        return (min if forward else max)(within_tolerance, default=(0, None))[1]

    schema = {"key": "string", "time": "int"}
    input_dfs = make_df(spark, schema | {"id": "int"}, rows), make_df(
        spark, schema | {"note": "string"}, events
    )
    result_df = as_of_join(
        *input_dfs,
        ["key"],
        "time",
        nearest=["note"],
        inclusive=inclusive,
        forward=forward,
        tolerance=4,
    )
    assert sorted(result_df.collect(), key=lambda row: row.id) == [
        (*row, compute_expected(*row[:2])) for row in rows
    ]


def test_forward_join_aggregates_upcoming_events(spark):
    schema = {"key": "string", "time": "int"}
    left_df = make_df(spark, schema, [("a", time) for time in (None, 1, 2, 3, 4)])
    events_df = make_df(
        spark,
        schema | {"amount": "int", "peak": "int"},
        [("a", 1, 1, 9), ("a", 3, 10, 5), ("a", 3, 100, 7)],
    )
    result_df = (
        as_of_join(
            left_df, events_df, ["key"], "time", ["amount"], ["peak"], forward=True
        )
        .orderBy("time")
        .drop("key")
    )
    assert result_df.collect() == [
        (None, 0, None),
        (1, 111, 9),
        (2, 110, 7),
        (3, 110, 7),
        (4, 0, None),
    ]
    with pytest.raises(ValueError, match="nearest entry only"):
        as_of_join(left_df, events_df, ["key"], "time", ["amount"], tolerance=1)


def test_in_play_odds_use_state_at_quote_time_and_only_prior_seasons(spark):
    def make_match_incidents(match_id, years_ago, *events, league="AAA"):
        kickoff = KICKOFF.replace(year=KICKOFF.year - years_ago)
        timed_events = (
            (
                code,
                minute,
                format_feed_timestamp(kickoff + timedelta(minutes=minute - 1)),
            )
            for minute, code in events
        )
        return [
            incident(
                code, league=league, match_id=match_id, match_minute=m, event_time=t
            )
            for code, m, t in timed_events
        ]

    incidents = [
        *make_match_incidents(
            101, 0, (1, "Begin"), (10, "GOAL1"), (20, "CR2"), (90, "End")
        ),
        *make_match_incidents(102, 0, (1, "Begin"), (5, "GOAL1")),
        *make_match_incidents(1, 1, (1, "Begin"), (10, "GOAL1"), league="BBB"),
        *make_match_incidents(
            2, 2, (1, "Begin"), (5, "GOAL1"), (15, "GOAL2"), (90, "End")
        ),
    ]
    quote_minutes = [-1, 0, 8.99, 9, 30, 89, 89.01]
    quotes = [make_quote(n, 3.0, minutes) for n, minutes in enumerate(quote_minutes)]
    quotes += [
        quotes[3],
        make_quote(
            9, 3.0, match_id=2, quoted_at=KICKOFF.replace(year=KICKOFF.year - 2)
        ),
    ]
    incidents_df = make_df(spark, "incidents", incidents)
    result_df = compare_in_play_odds(
        make_df(spark, "odds_quotes", quotes),
        incidents_df,
        filter_usable_matches(match_table(incidents_df)),
    )
    actual_df = result_df.select(
        "quote_id",
        "match_minute",
        "home_goals",
        "away_corners",
        "precedents",
        "p_model",
        "edge",
    )
    assert sorted(actual_df.collect()) == [
        (1, 1, 0, 0, 2, 0.5, 0.5),
        (2, 1, 0, 0, 2, 0.5, 0.5),
        (3, 10, 1, 0, 2, 0.5, 0.5),
        (4, 20, 1, 1, 1, 1.0, 2.0),
        (5, 90, 1, 1, 1, 1.0, 2.0),
        (9, 1, 0, 0, 0, None, None),
    ]


def test_bets_use_first_qualifying_price_and_roi_is_grouped_by_phase(spark):
    prices = [
        # (outcome, match minute, odds, precedent count, model probability)
        ("H", 5, 9.0, 29, 0.5),
        ("H", 10, 2.1, 30, 0.5),
        ("H", 15, 2.2, 30, 0.5),
        ("H", 15, 2.5, 30, 0.5),
        ("H", 16, 8.0, 30, 0.5),
        ("H", 16, 1.5, 30, 0.5),
        ("D", 1, 5.0, 30, 0.0),
        ("A", 95, 4.4, 30, 0.25),
    ]
    schema = {
        "league": "string",
        "match_id": "bigint",
        "quote_id": "bigint",
        "quoted_at": "timestamp_ntz",
    }
    schema |= {
        "outcome": "string",
        "match_minute": "int",
        "book_odds": "double",
        "precedents": "bigint",
    }
    rows = [
        ("AAA", 101, n, KICKOFF + timedelta(minutes=price[1]), *price)
        for n, price in enumerate(prices)
    ]
    comparison_df = make_df(spark, schema | {"p_model": "double"}, rows).selectExpr(
        "*", "p_model * book_odds - 1 AS edge"
    )
    bets_df = select_in_play_bets(
        comparison_df, match_table(make_df(spark, "incidents", [incident("GOAL1")]))
    )
    assert sorted(compute_roi_by_phase(bets_df).drop("league").collect()) == [
        ("as_written", 16, 1, 1, 0.5, -0.25, 0.5),
        ("value", 1, 1, 1, 1.5, 0.25, 1.5),
        ("value", 76, 1, 0, -1.0, pytest.approx(0.1), -1.0),
    ]


def test_price_is_stale_from_next_goal_until_repriced(spark):
    def make_incident_at(minutes, code):
        return incident(
            code,
            match_minute=minutes + 1,
            event_time=format_feed_timestamp(KICKOFF + timedelta(minutes=minutes)),
        )

    incidents = [
        make_incident_at(0, "Begin"),
        make_incident_at(10, "GOAL1"),
        make_incident_at(10, "GOAL1"),
        make_incident_at(30, "GOAL2"),
        make_incident_at(60, "GOAL1"),
        make_incident_at(60, "GOAL2"),
    ]
    quotes = [
        make_quote(1, 2.5),
        make_quote(2, 2.0, 5),
        make_quote(2, 2.0, 5),
        make_quote(3, 1.25, 10.5),
        make_quote(4, 1.6, 10.5),
    ]
    quotes += [
        make_quote(5, 4.0, 30),
        make_quote(6, 5.0, 70.01),
        make_quote(7, 3.0, bookmaker="Bramble"),
        make_quote(8, 3.0, match_id=5),
    ]
    incidents_df = make_df(spark, "incidents", incidents)
    stale_df = find_stale_prices(
        make_df(spark, "odds_quotes", quotes),
        incidents_df,
        filter_usable_matches(match_table(incidents_df)),
    )
    actual_df = stale_df.select(
        "quote_id",
        "goal_minute",
        "scorer",
        "new_odds",
        "stale_seconds",
        "probability_move",
    )
    assert sorted(actual_df.collect()) == [
        (2, 11, "home", 1.25, 30, pytest.approx(0.3)),
        (4, 31, "away", 4.0, 0, -0.375),
        (5, 61, "both", None, None, None),
        (7, 11, "home", None, None, None),
    ]
    assert sorted(compute_repricing_speed(stale_df).drop("league").collect()) == [
        ("Acorn", 3, 2, 15, 30, pytest.approx(0.3)),
        ("Bramble", 1, 0, None, None, None),
    ]


def test_large_event_log_is_sorted_in_bounded_partitions(spark, limit_groups):
    limit_groups(2000)
    n_rows = 2000 * (spark.sparkContext.defaultParallelism + 8)
    left_df = spark.range(n_rows // 2).selectExpr("id DIV 10 AS key", "id % 10 AS time")
    events_df = left_df.withColumn("code", col("time") % 2)
    sum_exprs = {"odd": (col("code") == 1).cast("bigint")}
    result = as_of_join(
        left_df, events_df, ["key"], "time", sum_exprs, at_most=20, n_rows=n_rows
    )
    result = result.withColumn("task", spark_partition_id()).toPandas()
    assert len(result) == n_rows // 2 and (result.odd == (result.time + 1) // 2).all()
    assert result.task.value_counts().max() < 1500
