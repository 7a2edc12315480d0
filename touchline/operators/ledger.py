"""Derive settlement, long-term returns and exposure from the change log of tracked bets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct, when

from touchline.functions.betting import is_accepted_bet, is_well_formed_bet
from touchline.functions.numeric import round_for_comparison, safe_divide
from touchline.operators.matches import LEAGUE_SEASON, MATCH_ID, join_to_matches
from touchline.operators.odds import PRICE_LINE
from touchline.operators.skew import skew_aware_join

BET_DETAILS = (*PRICE_LINE, "stake", "taken_odds", "bet_status")
STATE_COLUMNS = ("bet_id", "update_id", *BET_DETAILS, "updated_at")


def _latest_update() -> Column:
    """Return an aggregate expression that selects a bet's latest update as a struct, preserving null fields."""
    return F.max(struct("updated_at", "update_id", *BET_DETAILS)).alias("latest")


def get_latest_bet_states(updates: DataFrame) -> DataFrame:
    """Return the latest state of each bet, tolerating out-of-order and duplicate updates."""
    return (
        updates.groupBy("bet_id")
        .agg(_latest_update())
        .select("bet_id", "latest.*")
        .select(*STATE_COLUMNS)
    )


def build_bet_ledger(distinct_updates: DataFrame) -> DataFrame:
    """Return the latest state of each bet, with its placement time and number of ``updates``."""
    bets = distinct_updates.groupBy("bet_id").agg(
        _latest_update(),
        F.min("updated_at").alias("placed_at"),
        count("*").alias("updates"),
    )
    return bets.select("*", "latest.*").select(*STATE_COLUMNS, "placed_at", "updates")


def settle_bets(bet_states: DataFrame, usable_matches: DataFrame) -> DataFrame:
    """Add the match's ``season`` and ``result``, the ``settlement`` status and the exact decimal ``profit``."""
    settlement = (
        when(~is_accepted_bet(), "not_placed")
        .when(~is_well_formed_bet(), "invalid")
        .when(col("result").isNull(), "open")
        .when(col("outcome") == col("result"), "won")
        .otherwise("lost")
    )
    stake = col("stake")
    profit = when(col("settlement") == "won", stake * (col("taken_odds") - 1)).when(
        col("settlement") == "lost", -stake
    )
    bets_with_result = join_to_matches(
        bet_states, usable_matches.select(*MATCH_ID, "season", "result"), "left"
    )
    return bets_with_result.withColumn("settlement", settlement).withColumn(
        "profit", profit.cast("decimal(22,4)")
    )


def _filter_decided_bets(settled_bets: DataFrame) -> DataFrame:
    return settled_bets.filter(col("settlement").isin("won", "lost"))


def compute_betting_performance(settled_bets: DataFrame) -> DataFrame:
    """Compute per-season and cumulative profit and ROI of won and lost bets for each league."""
    season_totals = (
        _filter_decided_bets(settled_bets)
        .groupBy(*LEAGUE_SEASON)
        .agg(
            count("*").alias("bets"),
            count_if(col("settlement") == "won").alias("won"),
            F.sum("stake").alias("staked"),
            F.sum("profit").alias("profit"),
        )
    )
    running_window = Window.partitionBy("league").orderBy("season")
    running_profit = F.sum("profit").over(running_window)
    return season_totals.withColumns(
        {
            "roi": safe_divide(col("profit"), col("staked")),
            "running_profit": running_profit,
            "running_roi": safe_divide(
                running_profit, F.sum("staked").over(running_window)
            ),
        }
    )


def compute_closing_line_value(
    settled_bets: DataFrame, closing_prices: DataFrame
) -> DataFrame:
    """Compare the odds taken with the same bookmaker's closing price, per league and bookmaker."""
    bets_with_closing = skew_aware_join(
        _filter_decided_bets(settled_bets),
        closing_prices.select(*PRICE_LINE, "book_odds"),
        PRICE_LINE,
    )
    odds_ratio = col("taken_odds").cast("double") / col("book_odds")
    stake = col("stake").cast("double")
    return bets_with_closing.groupBy("league", "bookmaker").agg(
        count("*").alias("bets"),
        count_if(round_for_comparison(odds_ratio) > 1).alias("beat_close"),
        avg(odds_ratio).alias("mean_ratio"),
        (F.sum(stake * odds_ratio) / F.sum(stake)).alias("weighted_ratio"),
    )


def with_live_flag(bet_states: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Add ``is_live``, which is true for accepted, well-formed bets on an upcoming fixture."""
    scheduled_matches = fixtures.select(*MATCH_ID, lit(True).alias("is_live"))
    is_live = col("is_live").isNotNull() & is_accepted_bet() & is_well_formed_bet()
    return join_to_matches(bet_states, scheduled_matches, "left").withColumn(
        "is_live", is_live
    )
