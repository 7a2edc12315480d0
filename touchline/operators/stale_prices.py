"""Prices that a goal overtook, and how long their bookmaker left them standing.

Until it is replaced, such a price knows nothing of the goal. It shows an edge that no bookmaker would honour,
so the time it stands tells for how long after a goal a bookmaker's feed cannot be bet on.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, struct, timestamp_diff, when

from touchline.functions.incidents import GOAL_STEMS, SIDES, is_incident
from touchline.operators.as_of import as_of_join
from touchline.operators.matches import MATCH_ID, join_to_matches, extract_match_events
from touchline.operators.odds import (
    PRICE_LINE,
    QUOTE_COLUMNS,
    QUOTE_ORDER,
    valid_quotes,
)
from touchline.operators.skew import sorted_aggregate
from touchline.session import run_concurrently, save_step

# A price that follows a goal by more than this is no longer an answer to it.
REPRICING_TIMEOUT_SECONDS = 600


def find_stale_prices(
    quotes: DataFrame,
    incidents: DataFrame,
    usable: DataFrame,
    patience_seconds: int = REPRICING_TIMEOUT_SECONDS,
) -> DataFrame:
    """One row per valid quote that was the latest of its price line when the next goal of a usable match fell.

    A quote set at the very time of a goal knows of it. ``scorer`` is ``home`` or ``away``, or ``both`` for goals in
    one second. ``new_odds`` is the line's first price from ``goal_ts`` on and ``stale_seconds`` the wait for it;
    ``probability_move`` is the change of the implied probability. All three are null if no price came in time.

    Two forward as-of joins lead from a quote to its goal and on to the new price. So a match with many
    goals and many quotes costs their sum, not their product.
    """
    offered, goals = run_concurrently(
        quotes.sparkSession,
        lambda: save_step(valid_quotes(quotes).select(*QUOTE_COLUMNS).distinct()),
        lambda: save_step(
            join_to_matches(_goals(incidents), usable.select(*MATCH_ID), "semi")
        ),
    )
    goal = ("goal_ts", "goal_minute", "scorer")
    coming = goals.withColumn("quoted_at", col("goal_ts"))
    waiting = as_of_join(
        offered,
        coming,
        MATCH_ID,
        "quoted_at",
        nearest=goal,
        inclusive=False,
        forward=True,
    )
    latest = F.max(struct(*QUOTE_ORDER, "book_odds")).alias("latest")
    standing = sorted_aggregate(
        waiting.dropna(subset=["goal_ts"]), [*PRICE_LINE, *goal], latest
    )

    answer = {"quote_id": "new_id", "quoted_at": "new_at", "book_odds": "new_odds"}
    answered = as_of_join(
        standing.select(*PRICE_LINE, *goal, "latest.*"),
        offered.withColumn("goal_ts", col("quoted_at")).withColumnsRenamed(answer),
        PRICE_LINE,
        "goal_ts",
        nearest=list(answer.values()),
        forward=True,
        tolerance=timedelta(seconds=patience_seconds),
    )
    return answered.select(
        *("quote_id", *PRICE_LINE, "quoted_at", "book_odds", *goal, "new_odds"),
        (timestamp_diff("MICROSECOND", "goal_ts", "new_at") / 1e6).alias(
            "stale_seconds"
        ),
        (1 / col("new_odds") - 1 / col("book_odds")).alias("probability_move"),
    )


def compute_repricing_speed(overtaken: DataFrame) -> DataFrame:
    """Per league and bookmaker: how many of the ``overtaken`` prices were replaced in time, and how soon.

    ``scorer_move`` is the mean rise of the scoring side's implied chance to win.
    """
    scorer_wins = when(col("scorer") == "home", "H").when(col("scorer") == "away", "A")
    return overtaken.groupBy("league", "bookmaker").agg(
        count("*").alias("overtaken"),
        count("new_odds").alias("repriced"),
        avg("stale_seconds").alias("mean_stale_seconds"),
        F.max("stale_seconds").alias("max_stale_seconds"),
        avg(when(col("outcome") == scorer_wins, col("probability_move"))).alias(
            "scorer_move"
        ),
    )


def _goals(incidents: DataFrame) -> DataFrame:
    """One row per match and time at which a goal fell, however often it was reported."""
    scored = extract_match_events(incidents.filter(is_incident(GOAL_STEMS)))
    home, away = (bool_or(is_incident(GOAL_STEMS, side)) for side in SIDES)
    goals = scored.groupBy(*MATCH_ID, col("event_ts").alias("goal_ts")).agg(
        F.min("match_minute").alias("goal_minute"),
        when(home & away, "both").when(home, "home").otherwise("away").alias("scorer"),
    )
    return goals.dropna(subset=["goal_ts"])
