"""Baseline returns from backing every closing price in an odds band.

Bookmakers tend to apply a higher margin to long odds (favourite-longshot bias). A betting rule that happens to pick
short odds therefore looks better than it is, so it should be benchmarked against the returns of its odds bands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_if, when

from touchline.functions.betting import unit_profit
from touchline.operators.matches import MATCH_ID, TEAMS, filter_usable_matches
from touchline.operators.odds import QUOTE_COLUMNS, get_latest_quotes

# Inclusive lower bound of each band, in decimal odds.
ODDS_BANDS = (1.0, 1.5, 2.0, 3.0, 5.0, 10.0)


def settled_closing_prices(matches: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the last quote before kick-off for each price line of a usable match, with a ``won`` flag.

    ``quotes`` must already be validated. Every step is keyed by match, so tables bucketed by match need no shuffle.
    """
    usable_matches = filter_usable_matches(
        matches.select(*MATCH_ID, *TEAMS, "kickoff_ts", "result")
    ).drop(*TEAMS)
    matched_quotes = quotes.select(*QUOTE_COLUMNS).join(usable_matches, list(MATCH_ID))
    closing_prices = get_latest_quotes(
        matched_quotes.filter(col("quoted_at") < col("kickoff_ts")).drop("kickoff_ts")
    )
    return closing_prices.withColumn("won", col("outcome") == col("result")).drop(
        "result"
    )


def compute_returns_by_band(settled_prices: DataFrame) -> DataFrame:
    """Compute unit-stake returns per league, bookmaker and odds band, where ``min_odds`` is the band's lower bound.

    ``implied_rate`` is the break-even win rate implied by the odds, and ``win_rate`` is the observed rate.
    """
    odds, won = col("book_odds"), col("won")
    band = coalesce(
        *(
            when(odds >= lower_bound, lower_bound)
            for lower_bound in reversed(ODDS_BANDS)
        )
    )
    return settled_prices.groupBy("league", "bookmaker", band.alias("min_odds")).agg(
        count("*").alias("prices"),
        count_if(won).alias("wins"),
        avg(1 / odds).alias("implied_rate"),
        avg(won.cast("int")).alias("win_rate"),
        avg(unit_profit(won, odds)).alias("roi"),
    )
