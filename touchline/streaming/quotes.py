"""Live jobs on the bookmakers' quote feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from touchline.functions.betting import BET_RULES, SAFE_BET_THRESHOLD
from touchline.functions.incidents import GOAL_STEMS, is_incident
from touchline.functions.outcomes import PROBABILITIES
from touchline.functions.time import time_bucket, seconds_between
from touchline.operators.bets import compare_odds, select_safe_bets
from touchline.operators.matches import MATCH_ID
from touchline.operators.odds import (
    PRICE_LINE,
    QUOTE_COLUMNS,
    SELECTION,
    get_best_odds,
    get_latest_quotes,
    filter_invalid_quotes,
    filter_quotes_before,
    valid_quotes,
)
from touchline.operators.skew import deduplicate_within_batches, skew_aware_join
from touchline.session import materialize, run_concurrently, scratch_steps
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.sinks import quarantine
from touchline.streaming.incidents import extract_live_events
from touchline.streaming.runner import run_foreach_batch

REACTION_WINDOW_SECONDS = 120
_GOAL_KEY = (*MATCH_ID, "incident", "goal_ts")


def maintain_best_odds(
    quotes: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Keep a board of the best current price per match and outcome.

    The best price can fall, so every bookmaker's current quote is stored too, and a batch rebuilds
    the board rows of the selections that it touches from those.
    """
    spark = quotes.sparkSession
    current = KeyedTable(
        spark,
        f"{folder}/current_quotes",
        SELECTION,
        quotes.select(*QUOTE_COLUMNS).schema,
    )
    board = KeyedTable(
        spark, f"{folder}/odds_board", SELECTION, get_best_odds(quotes).schema
    )

    def apply(arrived: DataFrame, batch: int) -> None:
        offers = materialize(
            get_latest_quotes(valid_quotes(arrived).select(*QUOTE_COLUMNS))
        )
        latest = materialize(
            get_latest_quotes(current.rows_of(offers, before=batch).unionByName(offers))
        )
        run_concurrently(
            spark,
            lambda: current.upsert(latest, load=batch),
            lambda: board.upsert(get_best_odds(latest), load=batch),
            lambda: quarantine(
                filter_invalid_quotes(arrived), folder, f"quotes/batch={batch}"
            ),
        )

    run_foreach_batch(quotes, folder, apply, interval)
    return board.read()


def raise_safe_bet_alerts(
    quotes: DataFrame,
    priced_fixtures: DataFrame,
    folder: str,
    interval: str | None = None,
    threshold: float = SAFE_BET_THRESHOLD,
    rules: Sequence[str] = BET_RULES,
) -> DataFrame:
    """Log one alert per quote that makes a fixture a safe bet.

    The log itself remembers what has been raised, however late a repeat comes. Joining batch by
    batch lets Spark split a popular fixture's quotes, which it cannot do in a stateful stream.
    """
    prices = materialize(
        priced_fixtures.select(*MATCH_ID, "scheduled_at", *PROBABILITIES)
    )

    def alerts_for(offers: DataFrame) -> DataFrame:
        safe = select_safe_bets(
            compare_odds(filter_quotes_before(offers, prices, "scheduled_at")),
            threshold,
            rules,
        )
        return safe.select(
            "quote_id",
            *PRICE_LINE,
            "quoted_at",
            "book_odds",
            "p_model",
            "model_odds",
            "bet_rule",
        )

    log = KeyedTable(
        quotes.sparkSession, f"{folder}/alerts", ["quote_id"], alerts_for(quotes).schema
    )

    def apply(arrived: DataFrame, batch: int) -> None:
        alerts = materialize(alerts_for(arrived).distinct())
        log.upsert(
            alerts.join(log.rows_of(alerts, before=batch), "quote_id", "anti"),
            load=batch,
        )

    run_foreach_batch(quotes, folder, apply, interval)
    return log.read()


def pair_goals_with_quotes(
    incidents: DataFrame, quotes: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Log each goal with the prices quoted in the two minutes after it, whichever arrives first.

    Either side may come weeks late, so both are remembered, as compact stored tables. A batch pairs its
    quotes with all goals so far, and its goals with the earlier quotes of their matches.
    """
    spark = quotes.sparkSession
    reported = extract_live_events(
        incidents.filter(is_incident(GOAL_STEMS))
    ).withColumnRenamed("event_ts", "goal_ts")
    goals = deduplicate_within_batches(reported.select(*_GOAL_KEY))
    offers = deduplicate_within_batches(valid_quotes(quotes).select(*QUOTE_COLUMNS))
    known_goals = KeyedTable(spark, f"{folder}/goals", _GOAL_KEY, goals.schema)
    known_offers = KeyedTable(
        spark, f"{folder}/quotes", [*MATCH_ID, "quote_id"], offers.schema
    )
    log = KeyedTable(
        spark,
        f"{folder}/goal_quotes",
        [*_GOAL_KEY, "quote_id"],
        _join_quotes_after_goals(goals, offers).schema,
    )

    def apply(arrived: DataFrame, batch: int) -> None:
        with scratch_steps(spark) as save:
            arrived = save(arrived)
            new_goals = save(
                arrived.filter(col("goal_ts").isNotNull()).select(*_GOAL_KEY).distinct()
            )
            new_offers = arrived.filter(col("goal_ts").isNull()).select(*QUOTE_COLUMNS)
            all_goals = new_goals.unionByName(
                known_goals.rows_of(new_offers, MATCH_ID, before=batch)
            )
            earlier_offers = known_offers.rows_of(new_goals, MATCH_ID, before=batch)
            pairs = _join_quotes_after_goals(all_goals, new_offers).unionByName(
                _join_quotes_after_goals(new_goals, earlier_offers)
            )
            spread = pairs.repartition(
                int(spark.conf.get("spark.sql.shuffle.partitions")), "quote_id"
            )
            run_concurrently(
                spark,
                lambda: known_goals.upsert(new_goals, load=batch),
                lambda: known_offers.upsert(new_offers, load=batch),
                lambda: log.upsert(spread.dropDuplicates(list(log.keys)), load=batch),
            )

    run_foreach_batch(
        goals.unionByName(offers, allowMissingColumns=True), folder, apply, interval
    )
    return log.read()


def _join_quotes_after_goals(goals: DataFrame, offers: DataFrame) -> DataFrame:
    """Join on the match and a two-minute cell of the clock, a goal standing in its own cell and the next.

    So a goal meets only nearby quotes, however busy its match is, and Spark can split a busy cell.
    """
    goal_cell = time_bucket(col("goal_ts"), REACTION_WINDOW_SECONDS)
    standing = goals.withColumn("cell", explode(array(goal_cell, goal_cell + 1)))
    placed = offers.withColumn(
        "cell", time_bucket(col("quoted_at"), REACTION_WINDOW_SECONDS)
    )
    return (
        skew_aware_join(placed, standing.hint("merge"), [*MATCH_ID, "cell"])
        .withColumn("lag_seconds", seconds_between(col("goal_ts"), col("quoted_at")))
        .filter(col("lag_seconds").between(0, REACTION_WINDOW_SECONDS))
        .select(
            *_GOAL_KEY, "quote_id", "bookmaker", "outcome", "book_odds", "lag_seconds"
        )
    )
