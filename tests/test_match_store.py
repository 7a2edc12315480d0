from functools import partial

import pytest

from tests.builders import (
    RESULTS_SCHEMA,
    append_rows,
    make_df,
    incident,
    make_quote,
    result,
)
from tests.comparing import assert_same_rows
from touchline.operators.coverage import quote_coverage
from touchline.operators.odds_bands import settled_closing_prices
from touchline.plans.markets import build_match_store, odds_band_returns
from touchline.sources.match_store import MatchStore


@pytest.fixture
def tables(spark):
    matches = [
        result(match_id, "2020-2021", "Ash", "Birch", "H")
        for match_id in (*range(40), 7)
    ]
    quotes = [make_quote(n, 2.0, match_id=n % 50) for n in range(200)] + [
        make_quote(-n, 2.0, match_id=7) for n in range(1, 100)
    ]
    return make_df(spark, RESULTS_SCHEMA, matches), make_df(
        spark, "odds_quotes", quotes
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_bucketed_tables_join_without_shuffle(spark, tmp_path, tables, plan_of):
    (matches_df, quotes_df), store_dir = tables, str(tmp_path / "it's my store")
    MatchStore.write(matches_df, quotes_df, store_dir, n_buckets=5)
    store = MatchStore.open(spark.newSession(), store_dir)
    plan = plan_of(store.quoted_matches())
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert_same_rows(
        store.quoted_matches(), quotes_df.join(matches_df, ["league", "match_id"])
    )
    assert len(list(tmp_path.glob("*/tables/quotes/*/*.parquet"))) == 5
    assert spark.catalog.listTables() == []

    compute_coverage = partial(
        quote_coverage,
        fixtures=make_df(spark, "fixtures", [{"league": "AAA", "match_id": 45}]),
    )
    exchange_subplans = plan_of(
        MatchStore.open(spark, store_dir).per_match(compute_coverage)
    ).split("Exchange")[1:]
    assert exchange_subplans and not any(
        "FileScan" in subplan for subplan in exchange_subplans
    )


def test_skewed_match_is_excluded_from_buckets(
    spark, tmp_path, tables, limit_groups, plan_of
):
    limit_groups(20)
    matches_df, quotes_df = tables
    store = MatchStore.write(matches_df, quotes_df, str(tmp_path))
    assert [
        (part_matches_df.count(), part_quotes_df.count())
        for part_matches_df, part_quotes_df in store.parts
    ] == [(39, 196), (2, 103)]
    assert "Exchange hashpartitioning" not in plan_of(store.quoted_matches())
    assert_same_rows(
        store.quoted_matches("left"),
        quotes_df.join(matches_df, ["league", "match_id"], "left"),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "tables/quotes")).drop("crowded"), quotes_df
    )


def test_rerun_overwrites_both_tables(spark, tmp_path):
    conflicting_incidents = [incident(), incident(home_team="Respelt")]
    quotes = [
        make_quote(1, 2.0),
        make_quote(1, 2.0),
        make_quote(2, 2.0, 0),
        make_quote(3, 1.0),
        make_quote(4, 2.0, match_id=5),
    ]
    append_rows(
        tmp_path,
        incidents=conflicting_incidents,
        odds_quotes=quotes,
        fixtures=[{"league": "AAA", "match_id": 5}],
    )
    build_match_store(spark, str(tmp_path), str(tmp_path / "store"))
    append_rows(
        tmp_path,
        incidents=[incident(match_id=102)],
        odds_quotes=[make_quote(5, 2.0, match_id=6)],
    )
    coverage_df = build_match_store(
        spark, str(tmp_path), str(tmp_path / "store"), n_buckets=3
    )
    assert sorted(
        coverage_df.select(
            "match_id", "match_rows", "quotes", "prematch_quotes", "coverage"
        ).collect()
    ) == [
        (5, 0, 1, 0, "fixture"),
        (6, 0, 1, 0, "unknown"),
        (101, 2, 2, 1, "quoted"),
        (102, 1, 0, 0, "unquoted"),
    ]
    assert spark.read.parquet(str(tmp_path / "store/quarantine/quotes")).select(
        "quote_id"
    ).collect() == [(3,)]


def test_open_raises_when_store_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no match store"):
        MatchStore.open(spark, str(tmp_path))


def test_store_preserves_schema_of_empty_quotes_table(spark, tmp_path, tables):
    matches_df, quotes_df = tables
    MatchStore.write(matches_df, quotes_df.filter("quote_id > 1000"), str(tmp_path))
    ((stored_matches_df, stored_quotes_df),) = MatchStore.open(
        spark, str(tmp_path)
    ).parts
    assert (
        stored_matches_df.count(),
        stored_quotes_df.count(),
        stored_quotes_df.dtypes,
    ) == (41, 0, quotes_df.dtypes)


def test_closing_prices_settle_from_existing_store_without_shuffle(
    spark, tmp_path, plan_of
):
    quotes = [
        make_quote(1, 9.0, -90),
        make_quote(2, 2.0),
        make_quote(3, 1.1, 0),
        make_quote(4, 2.5, outcome="D"),
    ]
    quotes += [
        make_quote(5, 10.0, outcome="A"),
        make_quote(6, 2.0, match_id=102),
        make_quote(7, 2.0, match_id=5),
    ]
    conflicting_incidents = [
        incident(match_id=102),
        incident(match_id=102, home_team="Respelt"),
    ]
    source_dir = append_rows(
        tmp_path, incidents=[incident(), *conflicting_incidents], odds_quotes=quotes
    )
    store_dir = str(tmp_path / "store")
    expected = [(2.0, 2, 1, 0.45, 0.5, 0.0), (10.0, 1, 0, 0.1, 0.0, -1.0)]
    for tables_dir in (source_dir, tmp_path / "not read again"):
        assert (
            sorted(
                row[2:]
                for row in odds_band_returns(
                    spark, str(tables_dir), store_dir
                ).collect()
            )
            == expected
        )
    assert "Exchange" not in plan_of(
        MatchStore.open(spark, store_dir).per_match(settled_closing_prices)
    )
