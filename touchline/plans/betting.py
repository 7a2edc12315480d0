"""Jobs that find bets on upcoming fixtures and track placed bets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.functions.betting import BET_RULES, SAFE_BET_THRESHOLD
from touchline.operators import bets, ledger, odds
from touchline.operators.matches import MATCH_ID
from touchline.plans.inputs import Inputs, Leagues, split_by_arrival_order
from touchline.session import materialize, resolve_output_dir, run_concurrently
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.sinks import quarantine, write_report, write_table


def find_safe_bets(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    output_dir: str | None = None,
    threshold: float = SAFE_BET_THRESHOLD,
    rules: Sequence[str] = BET_RULES,
) -> DataFrame:
    """Price upcoming fixtures and return the current bookmaker prices that pass the threshold."""
    inputs, output_dir = Inputs(spark, tables_dir, leagues), resolve_output_dir(
        spark, output_dir, "find_safe_bets"
    )
    quotes = inputs.table("odds_quotes")
    prices, _ = run_concurrently(
        spark,
        lambda: write_table(inputs.fixture_prices(), f"{output_dir}/fixture_prices"),
        lambda: quarantine(odds.filter_invalid_quotes(quotes), output_dir, "quotes"),
    )
    return write_table(
        bets.select_fixture_safe_bets(prices, quotes, threshold, rules),
        f"{output_dir}/safe_bets",
    )


def queue_bet_orders(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    threshold: float = SAFE_BET_THRESHOLD,
    rules: Sequence[str] = BET_RULES,
    stake: float = 1.0,
) -> DataFrame:
    """Add an order at the best price for each safe bet not yet placed or ordered, and return all orders.

    Orders are only recorded. Nothing is sent to a bookmaker.
    """
    inputs = Inputs(spark, tables_dir)
    safe_bets = bets.select_fixture_safe_bets(
        materialize(inputs.fixture_prices()),
        inputs.table("odds_quotes"),
        threshold,
        rules,
    )
    candidate_orders = bets.build_bet_orders(
        safe_bets, ledger.get_latest_bet_states(inputs.table("bet_updates")), stake
    )
    return add_orders(
        candidate_orders, resolve_output_dir(spark, output_dir, "queue_bet_orders")
    )


def add_orders(candidate_orders: DataFrame, output_dir: str) -> DataFrame:
    """Insert the orders whose keys are not yet in the orders table, and return the full table."""
    orders = KeyedTable(
        candidate_orders.sparkSession,
        f"{output_dir}/orders",
        bets.BET_KEY,
        candidate_orders.schema,
    )
    orders.upsert(candidate_orders.join(orders.read(), list(bets.BET_KEY), "anti"))
    return orders.read()


def load_bet_updates(updates: DataFrame, ledger_dir: str) -> DataFrame:
    """Apply one batch of updates to the stored ledger and return the ledger.

    The batch is upserted into a history table keyed by update id, and the affected bets are rebuilt from it.
    The load is idempotent: duplicate and late updates need no special handling, and a failed batch can be rerun.
    """
    spark = updates.sparkSession
    history_table = KeyedTable(
        spark, f"{ledger_dir}/history", ["update_id"], updates.schema
    )
    history_table.upsert(updates.distinct())
    rebuilt_bets = ledger.build_bet_ledger(
        history_table.rows_of(updates, by=["bet_id"])
    )
    ledger_table = KeyedTable(
        spark, f"{ledger_dir}/ledger", ["bet_id"], rebuilt_bets.schema
    )
    ledger_table.upsert(rebuilt_bets)
    return ledger_table.read()


def upsert_bet_ledger(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Apply the change log to the ledger of current bet states in ``loads`` batches."""
    output_dir = resolve_output_dir(spark, output_dir, "upsert_bet_ledger")
    *batches, last = split_by_arrival_order(
        Inputs(spark, tables_dir).table("bet_updates"), col("update_id"), loads
    )
    for batch in batches:
        load_bet_updates(batch, output_dir)
    return load_bet_updates(last, output_dir)


def _settled(inputs: Inputs, usable_matches: DataFrame) -> DataFrame:
    return ledger.settle_bets(
        ledger.get_latest_bet_states(inputs.table("bet_updates")), usable_matches
    )


def settle_bets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle every tracked bet against the match results."""
    inputs = Inputs(spark, tables_dir)
    return _settled(inputs, inputs.usable_scores()).select(
        "bet_id",
        *MATCH_ID,
        "outcome",
        "stake",
        "taken_odds",
        "season",
        "result",
        "settlement",
        "profit",
    )


def betting_performance_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Settle the tracked bets and report long-term profit and ROI per league and season."""
    inputs = Inputs(spark, tables_dir)
    output_dir = resolve_output_dir(spark, output_dir, "betting_performance_report")
    _, report = publish_performance(
        _settled(inputs, inputs.usable_scores()), output_dir
    )
    return report


def publish_performance(
    settled: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the settled bets and their report, quarantine invalid bets, and return the stored bets and report."""
    settled = write_table(settled, f"{output_dir}/settled_bets")
    report = materialize(ledger.compute_betting_performance(settled))
    run_concurrently(
        settled.sparkSession,
        lambda: write_report(report, f"{output_dir}/betting_performance.csv"),
        lambda: quarantine(
            settled.filter(col("settlement") == "invalid"), output_dir, "bets"
        ),
    )
    return settled, report


def closing_line_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure whether placed bets beat the same bookmaker's closing odds, a leading indicator of long-term profit."""
    inputs = Inputs(spark, tables_dir)
    matches = materialize(inputs.usable_scores())
    return ledger.compute_closing_line_value(
        _settled(inputs, matches),
        odds.get_closing_prices(inputs.table("odds_quotes"), matches),
    )
