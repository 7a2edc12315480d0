"""Jobs that analyse bookmaker prices and backtest the safe-bet rules against them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.betting import BET_RULES, SAFE_BET_THRESHOLD
from touchline.functions.outcomes import PROBABILITIES
from touchline.operators import (
    backtest,
    bets,
    bootstrap,
    coverage,
    forecasts,
    in_play_odds,
    odds,
    sketches,
    slippage,
)
from touchline.operators.matches import MATCH_ID
from touchline.operators.odds_bands import (
    compute_returns_by_band,
    settled_closing_prices,
)
from touchline.operators.stale_prices import (
    REPRICING_TIMEOUT_SECONDS,
    find_stale_prices,
    compute_repricing_speed,
)
from touchline.plans.inputs import Inputs, Leagues
from touchline.session import materialize, resolve_output_dir, run_concurrently
from touchline.sources.match_store import MatchStore
from touchline.sources.sinks import quarantine, write_report, write_table


def _load_closing_prices(inputs: Inputs) -> DataFrame:
    return odds.get_closing_prices(inputs.table("odds_quotes"), inputs.usable_scores())


def _compare_closing_odds(inputs: Inputs) -> DataFrame:
    return bets.compare_odds(
        odds.get_closing_prices(inputs.table("odds_quotes"), inputs.kickoff_prices())
    )


def _build_placed_bets(inputs: Inputs, threshold: float) -> DataFrame:
    return backtest.simulate_bets(
        bets.select_safe_bets(_compare_closing_odds(inputs), threshold)
    )


def _write_store(
    inputs: Inputs, store_dir: str, n_buckets: int | None = None
) -> MatchStore:
    quotes = inputs.table("odds_quotes")
    store, _ = run_concurrently(
        inputs.spark,
        lambda: MatchStore.write(
            inputs.matches(), odds.valid_quotes(quotes).distinct(), store_dir, n_buckets
        ),
        lambda: quarantine(odds.filter_invalid_quotes(quotes), store_dir, "quotes"),
    )
    return store


def closing_odds(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each bookmaker's opening and closing prices and price change count. Invalid quotes are quarantined."""
    inputs, output_dir = Inputs(spark, tables_dir, leagues), resolve_output_dir(
        spark, output_dir, "closing_odds"
    )
    quotes = inputs.table("odds_quotes")
    odds_summary, _ = run_concurrently(
        spark,
        lambda: odds.closing_odds(quotes, inputs.usable_scores()),
        lambda: quarantine(odds.filter_invalid_quotes(quotes), output_dir, "quotes"),
    )
    return odds_summary


def bookmaker_margins(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Compute each bookmaker's margin on closing prices, by league and season."""
    return odds.bookmaker_margins(
        _load_closing_prices(Inputs(spark, tables_dir, leagues))
    )


def market_consensus(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Compute one margin-free market probability per match and outcome."""
    return odds.compute_market_consensus(
        _load_closing_prices(Inputs(spark, tables_dir, leagues))
    )


def arbitrage_matches(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Find matches where the best closing prices across bookmakers guaranteed a profit."""
    return odds.find_arbitrage_matches(
        _load_closing_prices(Inputs(spark, tables_dir, leagues))
    )


def approx_quote_quantiles(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Compute approximate quantiles of each bookmaker's prices and delivery latency."""
    return sketches.approx_quote_quantiles(
        Inputs(spark, tables_dir, leagues).table("odds_quotes")
    )


def compare_odds(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Compare the model's fair odds with each bookmaker's closing odds and compute the edge."""
    comparison = _compare_closing_odds(Inputs(spark, tables_dir, leagues))
    return comparison.select(
        *odds.PRICE_LINE,
        "season",
        "p_model",
        "model_odds",
        "book_odds",
        "p_implied",
        "edge",
    )


def compare_in_play_odds(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Return each in-play quote with the match state at quote time and its edge over that state's historical outcomes.

    ``leagues`` filters only the quotes; historical samples always come from all leagues.
    """
    unfiltered_inputs = Inputs(spark, tables_dir)
    quotes = Inputs(spark, tables_dir, leagues).table("odds_quotes")
    return in_play_odds.compare_in_play_odds(
        quotes, unfiltered_inputs.table("incidents"), unfiltered_inputs.usable_scores()
    )


def in_play_backtest(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    output_dir: str | None = None,
    threshold: float = SAFE_BET_THRESHOLD,
    min_precedents: int = in_play_odds.MIN_STATE_SAMPLES,
) -> DataFrame:
    """Backtest the safe-bet rules on in-play quotes, by league and by the match phase in which a bet was placed.

    The individual settled bets are written to ``in_play_bets``.
    """
    unfiltered_inputs = Inputs(spark, tables_dir)
    quotes = Inputs(spark, tables_dir, leagues).table("odds_quotes")
    usable_matches = materialize(unfiltered_inputs.usable_scores())
    comparison = in_play_odds.compare_in_play_odds(
        quotes, unfiltered_inputs.table("incidents"), usable_matches
    )
    placed_bets = in_play_odds.select_in_play_bets(
        comparison, usable_matches, threshold, min_precedents
    )
    output_dir = resolve_output_dir(spark, output_dir, "in_play_backtest")
    return in_play_odds.compute_roi_by_phase(
        write_table(placed_bets, f"{output_dir}/in_play_bets")
    )


def stale_prices(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    output_dir: str | None = None,
    patience_seconds: int = REPRICING_TIMEOUT_SECONDS,
) -> DataFrame:
    """Find prices made stale by a goal, with the repricing latency and the size of the subsequent price change.

    Also writes a per-bookmaker summary to ``repricing_speed.csv``.
    """
    inputs = Inputs(spark, tables_dir, leagues)
    output_dir = resolve_output_dir(spark, output_dir, "stale_prices")
    quotes = inputs.table("odds_quotes")
    incidents = inputs.table("incidents")
    stale_df = find_stale_prices(
        quotes, incidents, inputs.usable_scores(), patience_seconds
    )
    stored_df = write_table(stale_df, f"{output_dir}/stale_prices")
    write_report(
        compute_repricing_speed(stored_df), f"{output_dir}/repricing_speed.csv"
    )
    return stored_df


def bet_slippage(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each accepted bet's slippage against the price its bookmaker was quoting at the time.

    Also writes ``slippage_by_bookmaker.csv``.
    """
    inputs = Inputs(spark, tables_dir, leagues)
    output_dir = resolve_output_dir(spark, output_dir, "bet_slippage")
    slippage_df = slippage.bet_slippage(
        inputs.table("bet_updates"), inputs.table("odds_quotes")
    )
    stored_df = write_table(slippage_df, f"{output_dir}/bet_slippage")
    write_report(
        slippage.aggregate_slippage_by_bookmaker(stored_df),
        f"{output_dir}/slippage_by_bookmaker.csv",
    )
    return stored_df


def build_match_store(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Write matches and valid quotes bucketed for shuffle-free joins, and report discrepancies between the two feeds.

    Invalid quotes are quarantined. Use ``MatchStore.open`` to read the store.
    """
    inputs = Inputs(spark, tables_dir)
    store_dir = resolve_output_dir(spark, store_dir, "match_store")
    store = _write_store(inputs, store_dir, n_buckets)
    return store.per_match(
        partial(coverage.quote_coverage, fixtures=inputs.table("fixtures"))
    )


def odds_band_returns(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the return from betting on every closing price, by league, bookmaker and odds band.

    Reads the match store in ``store_dir`` without refreshing it, and shuffles only the aggregates. If the store
    does not exist, it is first built from the input tables.
    """
    inputs = Inputs(spark, tables_dir)
    store_dir = resolve_output_dir(spark, store_dir, "match_store")
    store_exists = MatchStore.exists(spark, store_dir)
    store = (
        MatchStore.open(spark, store_dir)
        if store_exists
        else _write_store(inputs, store_dir)
    )
    return compute_returns_by_band(store.per_match(settled_closing_prices))


def safe_bets(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    threshold: float = SAFE_BET_THRESHOLD,
    rules: Sequence[str] = BET_RULES,
) -> DataFrame:
    """Return the historical closing prices that passed the safe-bet threshold."""
    safe_bets_df = bets.select_safe_bets(
        _compare_closing_odds(Inputs(spark, tables_dir, leagues)), threshold, rules
    )
    return safe_bets_df.select(
        *odds.PRICE_LINE,
        "bet_rule",
        "season",
        "p_model",
        "model_odds",
        "book_odds",
        "edge",
    )


def backtest_bets(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    threshold: float = SAFE_BET_THRESHOLD,
) -> DataFrame:
    """Backtest each safe bet, with the cumulative profit per rule and league."""
    return backtest.backtest_bets(
        _build_placed_bets(Inputs(spark, tables_dir, leagues), threshold)
    )


def backtest_roi(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    output_dir: str | None = None,
    threshold: float = SAFE_BET_THRESHOLD,
) -> DataFrame:
    """Write the backtest's return on investment and maximum drawdown per rule, league and season."""
    report = materialize(
        backtest.backtest_roi(
            _build_placed_bets(Inputs(spark, tables_dir, leagues), threshold)
        )
    )
    write_report(
        report,
        f"{resolve_output_dir(spark, output_dir, 'backtest_roi')}/backtest_roi.csv",
    )
    return report


def bet_threshold_sweep(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Compute the bet count and ROI across a range of safe-bet thresholds."""
    return backtest.bet_threshold_sweep(
        _compare_closing_odds(Inputs(spark, tables_dir, leagues))
    )


def bootstrap_roi(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    threshold: float = SAFE_BET_THRESHOLD,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each backtest ROI, to distinguish a real edge from sampling noise."""
    return bootstrap.bootstrap_roi(
        _build_placed_bets(Inputs(spark, tables_dir, leagues), threshold)
    )


def bankroll_backtest(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    threshold: float = SAFE_BET_THRESHOLD,
    kelly_share: float = 0.25,
    max_stake: float = 0.05,
) -> DataFrame:
    """Backtest the value bets with fractional Kelly staking, reporting bankroll growth and maximum drawdown."""
    safe_bets_df = bets.select_safe_bets(
        _compare_closing_odds(Inputs(spark, tables_dir, leagues)), threshold
    )
    return backtest.bankroll_backtest(safe_bets_df, kelly_share, max_stake)


def ensemble_backtest(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    threshold: float = SAFE_BET_THRESHOLD,
) -> DataFrame:
    """Backtest the safe-bet rules on the ensemble of third-party forecasts instead of the Elo prices."""
    inputs = Inputs(spark, tables_dir, leagues)
    usable_matches = materialize(inputs.usable_scores())
    predictions = forecasts.prematch_forecasts(
        inputs.table("forecasts"), usable_matches
    )
    ensemble_df = forecasts.ensemble_probabilities(
        predictions, inputs.table("model_weights")
    )
    priced_matches = usable_matches.join(
        ensemble_df.select(*MATCH_ID, *PROBABILITIES), list(MATCH_ID)
    )
    return backtest.backtest_forecasts(
        priced_matches, inputs.table("odds_quotes"), threshold
    )
