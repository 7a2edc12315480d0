"""Backtests of the safe-bet rules. Each bet has a stake of 1 unless stated otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    inline,
    least,
    lit,
    log1p,
    struct,
    when,
)

from touchline.functions.betting import (
    BET_RULES,
    SAFE_BET_THRESHOLD,
    validate_bet_rules,
    candidate_bet_rule,
    odds_gap_ratio,
    unit_profit,
)
from touchline.functions.numeric import safe_divide
from touchline.functions.outcomes import select_by_outcome
from touchline.operators.bets import (
    BET_KEY,
    select_best_bets,
    compare_odds,
    select_safe_bets,
)
from touchline.operators.matches import KICKOFF_ORDER, LEAGUE_SEASON
from touchline.operators.odds import SELECTION, get_closing_prices
from touchline.operators.ordered import OrderedGroups, build_ordered_groups

MONEY_DECIMALS = 6
# Time after kick-off by which the result is known, allowing for extra time.
SETTLEMENT_DELAY = timedelta(hours=3)
RULE_LEAGUE_KEY = ("bet_rule", "league")
RULE_SEASON_KEY = (*RULE_LEAGUE_KEY, "season")


def simulate_bets(safe_bets: DataFrame) -> DataFrame:
    """Return the bets that the rules would have placed on past matches, with ``won`` and ``profit``."""
    won = col("outcome") == col("result")
    return select_best_bets(safe_bets, "season", "kickoff_ts", "result").select(
        *BET_KEY,
        "season",
        "kickoff_ts",
        "bookmaker",
        "book_odds",
        won.alias("won"),
        unit_profit(won, col("book_odds")).alias("profit"),
    )


def _order_bets(bets: DataFrame, keys: Sequence[str]) -> OrderedGroups:
    return build_ordered_groups(
        bets, keys, [*KICKOFF_ORDER, select_by_outcome(col("outcome"), (0, 1, 2))]
    )


def _roi_aggregates() -> list[Column]:
    """Return aggregates for bet count, wins, profit and ROI. Rows with a null profit are not counted as bets."""
    bet_count = count("profit")
    profit = F.round(coalesce(F.sum("profit"), lit(0.0)), MONEY_DECIMALS)
    return [
        bet_count.alias("bets"),
        count_if("won").alias("won"),
        profit.alias("profit"),
        safe_divide(profit, bet_count).alias("roi"),
    ]


def backtest_bets(bets: DataFrame) -> DataFrame:
    """Number the placed bets chronologically per rule and league, and add ``running_profit``."""
    history = _order_bets(bets, RULE_LEAGUE_KEY).running(
        {"bet_no": lit(1), "running_profit": col("profit")}
    )
    return history.rows().withColumn(
        "running_profit", F.round("running_profit", MONEY_DECIMALS)
    )


def backtest_roi(bets: DataFrame) -> DataFrame:
    """Compute returns and maximum drawdown per rule, league and season."""
    history = _order_bets(bets.drop("bookmaker", "book_odds"), RULE_SEASON_KEY)
    balances = (
        history.running({"balance": col("profit")})
        .running(maxima={"peak": col("balance")})
        .rows()
    )
    drawdown = greatest("peak", lit(0.0)) - col("balance")
    return balances.groupBy(*RULE_SEASON_KEY).agg(
        *_roi_aggregates(),
        F.round(F.max(drawdown), MONEY_DECIMALS).alias("max_drawdown"),
    )


def backtest_forecasts(
    forecasts: DataFrame, quotes: DataFrame, threshold: float = SAFE_BET_THRESHOLD
) -> DataFrame:
    """Backtest forecasts of played matches, reporting returns and mean odds per rule, league and season."""
    bets = simulate_bets(
        select_safe_bets(compare_odds(get_closing_prices(quotes, forecasts)), threshold)
    )
    totals = bets.groupBy(*RULE_SEASON_KEY).agg(
        *_roi_aggregates(), avg("book_odds").alias("mean_odds")
    )
    return totals.select(*RULE_SEASON_KEY, "bets", "won", "mean_odds", "profit", "roi")


def bet_threshold_sweep(
    odds_comparison: DataFrame, threshold_pcts: Sequence[int] = range(105, 151, 5)
) -> DataFrame:
    """Compute returns per league, rule and threshold, reselecting the best qualifying odds for each."""
    validate_bet_rules(min(threshold_pcts) / 100, BET_RULES)
    odds = col("model_odds"), col("book_odds")
    cases = (
        struct(
            lit(rule).alias("bet_rule"),
            lit(pct).alias("threshold_pct"),
            F.max(
                when(
                    (col("leaning") == rule) & (col("gap") >= pct / 100),
                    col("book_odds"),
                )
            ).alias("taken"),
        )
        for rule, pct in product(BET_RULES, threshold_pcts)
    )
    selections = (
        odds_comparison.withColumns(
            {"leaning": candidate_bet_rule(*odds), "gap": odds_gap_ratio(*odds)}
        )
        .groupBy(*SELECTION, (col("outcome") == col("result")).alias("happened"))
        .agg(array(*cases).alias("cases"))
        .select("league", "happened", inline("cases"))
    )
    is_bet = col("taken").isNotNull()
    settled = selections.withColumns(
        {
            "won": is_bet & col("happened"),
            "profit": when(is_bet, unit_profit(col("happened"), col("taken"))),
        }
    )
    return settled.groupBy("league", "bet_rule", "threshold_pct").agg(
        *_roi_aggregates()
    )


def bankroll_backtest(
    safe_bets: DataFrame,
    kelly_share: float = 0.25,
    max_stake: float = 0.05,
    max_exposure: float = 0.95,
) -> DataFrame:
    """Simulate a bankroll per league and season using fractional Kelly staking on value bets.

    Matches with bets are sessionized by kick-off time, with an inactivity gap of ``SETTLEMENT_DELAY``.
    Stakes are fractions of the bankroll at the start of the session, which avoids look-ahead bias.
    Each is capped at ``max_stake``, and they are scaled down if the session total exceeds ``max_exposure``.
    Returns compound, so log growth is a running sum. ``max_drawdown`` is a fraction of the peak bankroll.
    """
    if not (kelly_share > 0 and max_stake > 0 and 0 < max_exposure < 1):
        raise ValueError(
            "Stakes must be positive and leave something even if every bet of a session loses"
        )
    bets = select_best_bets(
        safe_bets.filter(col("bet_rule") == "value"),
        "season",
        "kickoff_ts",
        "result",
        "edge",
    )
    stake = least(kelly_share * col("edge") / (col("book_odds") - 1), lit(max_stake))
    profit = stake * unit_profit(col("outcome") == col("result"), col("book_odds"))
    kickoffs = bets.groupBy(*LEAGUE_SEASON, "kickoff_ts").agg(
        count("*").alias("bets"),
        F.sum(stake).alias("staked"),
        F.sum(profit).alias("gain"),
    )
    is_new_session = col("kickoff_ts") >= col("previous") + lit(SETTLEMENT_DELAY)
    sessionized = (
        build_ordered_groups(kickoffs, LEAGUE_SEASON, ["kickoff_ts"])
        .running(maxima={"previous": col("kickoff_ts")}, include_current=False)
        .running({"session": is_new_session.cast("int")})
        .rows()
    )
    scale = least(max_exposure / F.sum("staked"), lit(1.0))
    sessions = sessionized.groupBy(*LEAGUE_SEASON, "session").agg(
        F.sum("bets").alias("bets"),
        (scale * F.sum("staked")).alias("staked"),
        log1p(scale * F.sum("gain")).alias("growth"),
    )
    history = build_ordered_groups(
        sessions,
        LEAGUE_SEASON,
        ["session"],
        at_most=timedelta(days=367) // SETTLEMENT_DELAY,
    )
    log_balances = (
        history.running({"level": col("growth")})
        .running(maxima={"peak": col("level")})
        .rows()
    )
    max_log_drawdown = F.max(greatest("peak", lit(0.0)) - col("level"))
    return log_balances.groupBy(*LEAGUE_SEASON).agg(
        F.sum("bets").alias("bets"),
        (F.sum("staked") / F.sum("bets")).alias("mean_stake"),
        F.sum("growth").alias("log_growth"),
        (1 - exp(-max_log_drawdown)).alias("max_drawdown"),
    )
