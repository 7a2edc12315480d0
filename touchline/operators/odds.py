"""Validate bookmaker quotes and derive closing prices and the market consensus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, avg, col, count, count_if, struct, when

from touchline.functions.betting import best_offer
from touchline.functions.numeric import round_for_comparison, is_finite
from touchline.functions.outcomes import (
    OUTCOME_NAMES,
    OUTCOMES,
    PROBABILITIES,
    probability_columns,
)
from touchline.operators.matches import LEAGUE_SEASON, MATCH_ID, join_to_matches
from touchline.operators.ordered import aggregate_with_quantiles, build_ordered_groups
from touchline.operators.skew import sorted_aggregate

SELECTION = (*MATCH_ID, "outcome")
PRICE_LINE = (*MATCH_ID, "bookmaker", "outcome")
QUOTE_ORDER = ("quoted_at", "quote_id")
QUOTE_COLUMNS = (*PRICE_LINE, *QUOTE_ORDER, "book_odds")


def _rejection_reason() -> Column:
    """Return the reason a quote is invalid, or null if it is valid."""
    odds = col("book_odds")
    reason = when(col("league").isNull() | col("match_id").isNull(), "missing_match")
    for name in ("bookmaker", "quoted_at", "outcome", "book_odds"):
        reason = reason.when(col(name).isNull(), f"missing_{name}")
    return reason.when(~col("outcome").isin(*OUTCOMES), "unknown_outcome").when(
        ~is_finite(odds) | (odds <= 1), "impossible_odds"
    )


def valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes with a non-null match key, bookmaker and timestamp, a known outcome and finite odds above 1."""
    has_required_fields = col("outcome").isin(*OUTCOMES)
    for name in (*MATCH_ID, "bookmaker", "quoted_at"):
        has_required_fields &= col(name).isNotNull()
    return quotes.filter(
        has_required_fields & (col("book_odds") > 1) & is_finite(col("book_odds"))
    )


def filter_invalid_quotes(quotes: DataFrame) -> DataFrame:
    """Return the quotes that fail validation, with the rejection ``reason``."""
    return quotes.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def filter_quotes_before(
    quotes: DataFrame, matches: DataFrame, cutoff_column: str = "kickoff_ts"
) -> DataFrame:
    """Join valid quotes to their match and keep those strictly before the timestamp in ``cutoff_column``."""
    matched_quotes = join_to_matches(
        valid_quotes(quotes).select(*QUOTE_COLUMNS), matches
    )
    return matched_quotes.filter(col("quoted_at") < col(cutoff_column))


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each bookmaker's latest quote per match and outcome. Extra columns must be constant within a match."""
    passthrough_aggs = (
        any_value(name).alias(name)
        for name in quotes.columns
        if name not in QUOTE_COLUMNS
    )
    latest = sorted_aggregate(
        quotes,
        PRICE_LINE,
        F.max(struct(*QUOTE_ORDER, "book_odds")).alias("latest"),
        *passthrough_aggs,
    )
    return latest.select("*", "latest.*").drop("latest")


def get_closing_prices(
    quotes: DataFrame, matches: DataFrame, cutoff_column: str = "kickoff_ts"
) -> DataFrame:
    """Return each bookmaker's last price before the cutoff. Requires neither deduplication nor a window."""
    return get_latest_quotes(filter_quotes_before(quotes, matches, cutoff_column))


def closing_odds(quotes: DataFrame, usable_matches: DataFrame) -> DataFrame:
    """Summarize each price line before kick-off: opening price, closing price and number of price changes."""
    distinct_quotes = valid_quotes(quotes).select(*QUOTE_COLUMNS).distinct()
    prematch_quotes = filter_quotes_before(
        distinct_quotes, usable_matches.select(*MATCH_ID, "season", "kickoff_ts")
    ).drop("kickoff_ts")
    quotes_with_previous = (
        build_ordered_groups(prematch_quotes, PRICE_LINE, QUOTE_ORDER)
        .trailing(1, {"previous_odds": F.max("book_odds")})
        .rows()
    )
    closing_quote = F.max(struct(*QUOTE_ORDER, "book_odds"))
    return quotes_with_previous.groupBy(*PRICE_LINE).agg(
        any_value("season").alias("season"),
        count("*").alias("quotes"),
        F.max(when(col("previous_odds").isNull(), col("book_odds"))).alias(
            "opening_odds"
        ),
        *(
            closing_quote[name].alias(name)
            for name in ("quote_id", "quoted_at", "book_odds")
        ),
        count_if(col("book_odds") != col("previous_odds")).alias("price_changes"),
    )


def build_complete_books(closing_prices: DataFrame) -> DataFrame:
    """Compute implied probabilities and ``overround`` for each match and bookmaker with all three outcomes priced."""
    implied_probabilities = (
        F.max(when(col("outcome") == outcome, 1 / col("book_odds"))).alias(name)
        for outcome, name in zip(OUTCOMES, PROBABILITIES)
    )
    home, draw, away = probability_columns()
    books = (
        closing_prices.groupBy(*MATCH_ID, "season", "bookmaker")
        .agg(*implied_probabilities)
        .withColumn("overround", home + draw + away)
    )
    return books.filter(col("overround").isNotNull())


def bookmaker_margins(closing_prices: DataFrame) -> DataFrame:
    """Summarize each bookmaker's overround distribution by league and season. An overround of 1 means no margin."""
    keys = [*LEAGUE_SEASON, "bookmaker"]
    aggregates = [
        count("*").alias("books"),
        avg("overround").alias("mean_overround"),
        F.min("overround").alias("min_overround"),
        F.max("overround").alias("max_overround"),
    ]
    books = build_complete_books(closing_prices).select(*keys, "overround")
    margins = aggregate_with_quantiles(
        books, keys, "overround", {"median_overround": 0.5}, aggregates
    )
    return margins.select(
        *keys,
        "books",
        "mean_overround",
        "median_overround",
        "min_overround",
        "max_overround",
    )


def compute_market_consensus(closing_prices: DataFrame) -> DataFrame:
    """Average the implied probabilities across bookmakers for each match, after removing the margin."""
    mean_probabilities = (
        avg(col(name) / col("overround")).alias(name) for name in PROBABILITIES
    )
    return (
        build_complete_books(closing_prices)
        .groupBy(*MATCH_ID, "season")
        .agg(count("*").alias("books"), *mean_probabilities)
    )


def get_best_odds(latest_quotes: DataFrame) -> DataFrame:
    """Return the best price and the number of quoting ``bookmakers`` per match and outcome."""
    best_odds = sorted_aggregate(
        latest_quotes,
        SELECTION,
        count("*").alias("bookmakers"),
        best_offer("quoted_at").alias("best"),
    )
    return best_odds.select(*SELECTION, "bookmakers", "best.*")


def find_arbitrage_matches(closing_prices: DataFrame) -> DataFrame:
    """Return matches where backing all three outcomes at the best prices would have guaranteed a profit."""
    pivot_aggs = (
        F.max(when(col("outcome") == outcome, col(source_column))).alias(
            f"{prefix}_{name}"
        )
        for outcome, name in zip(OUTCOMES, OUTCOME_NAMES)
        for prefix, source_column in (("odds", "book_odds"), ("bookmaker", "bookmaker"))
    )
    return (
        get_best_odds(closing_prices)
        .groupBy(*MATCH_ID)
        .agg(*pivot_aggs)
        .withColumn(
            "inverse_sum", sum(1 / col(f"odds_{name}") for name in OUTCOME_NAMES)
        )
        .filter(round_for_comparison(col("inverse_sum")) < 1)
        .withColumn("payout", 1 / col("inverse_sum"))
    )
