"""The odds at which bets were accepted, against what their bookmaker was quoting at that moment.

A backtest assumes that a quoted price can be had. Slippage tells by how much real bets fall short of it,
and so how much of a backtested edge is lost in placing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    struct,
    timestamp_diff,
    when,
)

from touchline.operators.as_of import as_of_join
from touchline.operators.odds import PRICE_LINE, QUOTE_COLUMNS, valid_quotes
from touchline.operators.skew import sorted_aggregate


def bet_slippage(updates: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per bet that was ever accepted, with the valid quote of its price line that was standing then.

    A bet counts at its first acceptance with a stake above 0 and odds above 1. A quote of that very time is
    standing, and of several the one that arrived last. ``slippage`` is the taken odds over the quoted ones, less
    1, so it is negative for a worse price. The quote's columns are null if the line had no price yet.

    The as-of join sorts bets and quotes together, so a popular match costs their sum, not their product.
    """
    offered = valid_quotes(quotes).select(
        *QUOTE_COLUMNS, col("quoted_at").alias("accepted_at")
    )
    standing = ["quote_id", "quoted_at", "book_odds"]
    priced = as_of_join(
        _get_first_acceptances(updates),
        offered,
        PRICE_LINE,
        "accepted_at",
        nearest=standing,
    )
    return priced.select(
        *(
            "bet_id",
            *PRICE_LINE,
            "accepted_at",
            "stake",
            "taken_odds",
            "quote_id",
            "book_odds",
        ),
        (timestamp_diff("MICROSECOND", "quoted_at", "accepted_at") / 1e6).alias(
            "quote_age_seconds"
        ),
        (col("taken_odds").cast("double") / col("book_odds") - 1).alias("slippage"),
    )


def aggregate_slippage_by_bookmaker(bets: DataFrame) -> DataFrame:
    """Per bookmaker: its bets, those that had a quote, those taken below it, and their slippage weighted by stake."""
    quoted_stake = when(isnotnull("slippage"), col("stake").cast("double"))
    return bets.groupBy("bookmaker").agg(
        count("*").alias("bets"),
        count("slippage").alias("quoted_bets"),
        count_if(col("slippage") < 0).alias("worse_bets"),
        (F.sum(quoted_stake * col("slippage")) / F.sum(quoted_stake)).alias("slippage"),
    )


def _get_first_acceptances(updates: DataFrame) -> DataFrame:
    accepted = updates.filter(
        (col("bet_status") == "accepted") & (col("stake") > 0) & (col("taken_odds") > 1)
    )
    change = struct(
        col("updated_at").alias("accepted_at"),
        "update_id",
        *PRICE_LINE,
        "stake",
        "taken_odds",
    )
    return sorted_aggregate(accepted, ["bet_id"], F.min(change).alias("first")).select(
        "bet_id", "first.*"
    )
