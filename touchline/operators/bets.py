"""Compare model and bookmaker odds to compute edges, select safe bets and build orders."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from touchline.functions.betting import (
    BET_RULES,
    SAFE_BET_THRESHOLD,
    best_offer,
    validate_bet_rules,
    candidate_bet_rule,
    odds_gap_ratio,
)
from touchline.functions.elo import fair_odds
from touchline.functions.outcomes import select_by_outcome, probability_columns
from touchline.operators.matches import filter_by_matches
from touchline.operators.odds import (
    PRICE_LINE,
    QUOTE_COLUMNS,
    SELECTION,
    get_closing_prices,
)
from touchline.operators.skew import sorted_aggregate

BET_KEY = ("bet_rule", *SELECTION)
OPEN_STATES = ("requested", "accepted")


def compare_odds(quotes: DataFrame) -> DataFrame:
    """Add model odds, implied probability and edge to quotes that include the three outcome probabilities.

    ``edge`` is the expected profit on a unit stake. Outcomes without a positive probability have
    no fair odds and are dropped.
    """
    p_model = col("p_model")
    book_odds = col("book_odds")
    return (
        quotes.withColumn(
            "p_model", select_by_outcome(col("outcome"), probability_columns())
        )
        .filter(p_model > 0)
        .withColumns(
            {
                "model_odds": fair_odds(p_model),
                "p_implied": 1 / book_odds,
                "edge": p_model * book_odds - 1,
            }
        )
    )


def select_safe_bets(
    compared_odds: DataFrame,
    threshold: float = SAFE_BET_THRESHOLD,
    rules: Sequence[str] = BET_RULES,
) -> DataFrame:
    """Return quotes whose odds gap ratio is at least ``threshold``, labelled with the matching ``bet_rule``."""
    validate_bet_rules(threshold, rules)
    odds = col("model_odds"), col("book_odds")
    candidates = compared_odds.filter(odds_gap_ratio(*odds) >= threshold).withColumn(
        "bet_rule", candidate_bet_rule(*odds)
    )
    return candidates.filter(col("bet_rule").isin(list(rules)))


def select_fixture_safe_bets(
    priced_fixtures: DataFrame,
    quotes: DataFrame,
    threshold: float = SAFE_BET_THRESHOLD,
    rules: Sequence[str] = BET_RULES,
) -> DataFrame:
    """Select safe bets for the fixtures using only each bookmaker's latest prices.

    ``priced_fixtures`` is read several times, so it should be materialized. Quotes for other matches and exact
    duplicates are dropped before the join.
    """
    fixture_quotes = (
        filter_by_matches(quotes, priced_fixtures).select(*QUOTE_COLUMNS).distinct()
    )
    safe_bets = select_safe_bets(
        compare_odds(
            get_closing_prices(fixture_quotes, priced_fixtures, "scheduled_at")
        ),
        threshold,
        rules,
    )
    return safe_bets.select(
        *PRICE_LINE,
        "scheduled_at",
        "quote_id",
        "book_odds",
        "p_model",
        "model_odds",
        "edge",
        "bet_rule",
    )


def select_best_bets(safe_bets: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the best-priced bet per rule, match and outcome, including ``extra_columns``."""
    return sorted_aggregate(
        safe_bets, BET_KEY, best_offer(*extra_columns).alias("best")
    ).select(*BET_KEY, "best.*")


def build_bet_orders(
    safe_bets: DataFrame, ledger: DataFrame, stake: Decimal | float = 1
) -> DataFrame:
    """Build orders for the best safe bets, excluding selections that already have an open bet in the ledger."""
    if not stake > 0:
        raise ValueError(f"The stake must be positive, got {stake}")
    open_selections = (
        ledger.filter(col("bet_status").isin(*OPEN_STATES))
        .select(*SELECTION)
        .distinct()
    )
    orders = select_best_bets(safe_bets, "quote_id", "edge").join(
        open_selections, list(SELECTION), "anti"
    )
    amount = lit(str(stake)).cast("decimal(12,2)")
    return orders.select(
        *BET_KEY, "bookmaker", "quote_id", "book_odds", "edge", amount.alias("stake")
    )
