"""The scheduled betting pipeline, from ingesting a delivery of match files to queuing orders and settling bets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from touchline.functions.elo import DEFAULT_ELO, EloParams
from touchline.operators import bets, ledger, odds, pricing
from touchline.operators.matches import (
    MATCH_ID,
    SCORE_COLUMNS,
    match_table,
    filter_by_matches,
    filter_usable_matches,
)
from touchline.operators.skew import skew_aware_join
from touchline.plans.betting import add_orders, publish_performance
from touchline.plans.ingest import absorb_delivery
from touchline.plans.inputs import Inputs
from touchline.session import materialize, resolve_output_dir, run_concurrently
from touchline.sources.sinks import quarantine, write_table

_MONEY_TYPE = "decimal(32,4)"


def delivery_to_orders(
    spark: SparkSession,
    tables_dir: str,
    delivery_dir: str | None = None,
    store_dir: str | None = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Ingest a delivery, refresh matches and ratings, price fixtures, queue orders and resettle bets.

    Reads the league directories in ``delivery_dir`` if given, otherwise the ``match_files`` table. Returns one
    row per league with delivered, priced, ordered and settled counts, and the changes in settlements and profit
    relative to using only the incident log. Orders are only recorded, and are never duplicated.
    """
    inputs, store_dir = Inputs(spark, tables_dir), resolve_output_dir(
        spark, store_dir, "delivery_to_orders"
    )
    ingested = absorb_delivery(inputs, store_dir, delivery_dir)
    quotes = inputs.table("odds_quotes")
    usable_matches, bet_states, delivered_ids, _ = run_concurrently(
        spark,
        lambda: materialize(
            filter_usable_matches(ingested.matches.read().select(*SCORE_COLUMNS))
        ),
        lambda: materialize(ledger.get_latest_bet_states(inputs.table("bet_updates"))),
        lambda: materialize(ingested.delivered.select(*MATCH_ID).distinct()),
        lambda: quarantine(odds.filter_invalid_quotes(quotes), store_dir, "quotes"),
    )
    ratings = write_table(
        pricing.compute_current_ratings(usable_matches, params),
        f"{store_dir}/current_ratings",
    )
    prices = pricing.price_from_ratings(inputs.table("fixtures"), ratings, params)
    prices = write_table(prices, f"{store_dir}/fixture_prices")
    orders = add_orders(
        bets.build_bet_orders(
            bets.select_fixture_safe_bets(prices, quotes), bet_states
        ),
        store_dir,
    )
    settled, _ = publish_performance(
        ledger.settle_bets(bet_states, usable_matches), store_dir
    )

    # Only bets on delivered matches can settle differently from the incident log baseline.
    log_scores = match_table(
        filter_by_matches(inputs.table("incidents"), delivered_ids)
    ).select(*SCORE_COLUMNS)
    baseline = ledger.settle_bets(
        skew_aware_join(bet_states, delivered_ids, MATCH_ID, "semi"),
        filter_usable_matches(log_scores),
    )
    compared = settled.join(
        baseline.selectExpr(
            "bet_id", "settlement AS earlier", "profit AS earlier_profit"
        ),
        "bet_id",
    )
    is_value_bet = col("bet_rule") == "value"
    delta = zeroifnull("profit") - zeroifnull("earlier_profit")
    return _sum_by_league(
        (inputs.table("incidents").select("league").distinct(), {}),
        (inputs.table("fixtures"), {}),
        (delivered_ids, {"delivered": lit(1)}),
        (usable_matches, {"matches": lit(1)}),
        (prices, {"priced_fixtures": lit(1)}),
        (
            orders,
            {
                "value_orders": is_value_bet.cast("int"),
                "as_written_orders": (~is_value_bet).cast("int"),
            },
        ),
        (orders.filter(is_value_bet), {"expected_profit": col("edge")}),
        (
            settled.filter(col("profit").isNotNull()),
            {"settled_bets": lit(1), "profit": col("profit")},
        ),
        (
            compared.filter(col("settlement") != col("earlier")),
            {"resettled_bets": lit(1), "profit_change": delta},
        ),
    ).withColumns(
        {name: col(name).cast(_MONEY_TYPE) for name in ("profit", "profit_change")}
    )


def _sum_by_league(*sources: tuple[DataFrame, dict[str, Column]]) -> DataFrame:
    """Sum each named metric for every league that appears in any source, filling missing totals with 0."""
    metric_dfs = (
        df.select("league", *(expr.alias(name) for name, expr in metrics.items()))
        for df, metrics in sources
    )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return unioned.groupBy("league").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in unioned.columns[1:])
    )
