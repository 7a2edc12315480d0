"""Compare in-play odds with the match state and the historical outcomes of that state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)

from touchline.functions.betting import SAFE_BET_THRESHOLD, unit_profit
from touchline.functions.elo import fair_odds
from touchline.functions.incidents import COUNTER_CODES, SIDES
from touchline.functions.numeric import safe_divide
from touchline.functions.outcomes import OUTCOME_NAMES, OUTCOMES, select_by_outcome
from touchline.functions.time import season_end_year
from touchline.operators.as_of import as_of_join
from touchline.operators.bets import BET_KEY, select_safe_bets
from touchline.operators.in_match import LEAD_STATISTICS
from touchline.operators.matches import MATCH_ID, join_to_matches, extract_match_events
from touchline.operators.odds import PRICE_LINE, QUOTE_COLUMNS, valid_quotes
from touchline.operators.ordered import build_ordered_groups
from touchline.operators.skew import (
    broadcast_if_small,
    skew_aware_join,
    sorted_aggregate,
)
from touchline.session import materialize, run_concurrently, save_step

STATE_COUNTERS = tuple(f"{side}_{name}" for name in LEAD_STATISTICS for side in SIDES)
# With fewer historical matches, the estimated outcome probability is too uncertain to bet on.
MIN_STATE_SAMPLES = 30
# Added time belongs to the last phase.
PHASE_MINUTES, LAST_MINUTE = 15, 90
_OUTCOME_COUNT_COLUMNS = tuple(f"{name}_endings" for name in OUTCOME_NAMES)
_STATE_KEY = ("season_end", "lead", "match_minute")


def compare_in_play_odds(
    quotes: DataFrame, incidents: DataFrame, usable_matches: DataFrame
) -> DataFrame:
    """Return each valid in-play quote for a usable match, with its edge and the match state at quote time.

    ``precedents`` counts matches from earlier seasons, across all leagues, with the same lead after the same
    minute. ``p_model`` is the fraction of those that ended in the quoted outcome, or null if there are none.
    """
    results = usable_matches.select(
        *MATCH_ID,
        "kickoff_ts",
        season_end_year(col("kickoff_ts")).alias("season_end"),
        "result",
    )
    state_changes, results = run_concurrently(
        quotes.sparkSession,
        lambda: save_step(extract_state_changes(incidents)),
        lambda: materialize(results),
    )
    quotes_with_state = save_step(
        join_quotes_to_match_state(
            quotes, state_changes, results.drop("result")
        ).withColumn("lead", _goal_difference())
    )
    historical_outcomes = materialize(
        _with_historical_outcomes(
            materialize(quotes_with_state.select(*_STATE_KEY).distinct()),
            state_changes,
            results,
        )
    )
    outcome_counts = [col(name) for name in _OUTCOME_COUNT_COLUMNS]
    p_model = safe_divide(
        select_by_outcome(col("outcome"), outcome_counts), sum(outcome_counts)
    )
    return skew_aware_join(
        quotes_with_state, broadcast_if_small(historical_outcomes), _STATE_KEY
    ).select(
        *(
            "quote_id",
            *PRICE_LINE,
            "quoted_at",
            "book_odds",
            "match_minute",
            *STATE_COUNTERS,
        ),
        sum(outcome_counts).alias("precedents"),
        p_model.alias("p_model"),
        (p_model * col("book_odds") - 1).alias("edge"),
    )


def select_in_play_bets(
    compared_odds: DataFrame,
    usable_matches: DataFrame,
    threshold: float = SAFE_BET_THRESHOLD,
    min_samples: int = MIN_STATE_SAMPLES,
) -> DataFrame:
    """Return one settled bet per rule, match and outcome, at the earliest quote that qualifies as a safe bet.

    Taking a later, better price would introduce look-ahead bias. Timestamp ties are broken by the highest odds.
    """
    eligible_quotes = compared_odds.filter(
        (col("precedents") >= min_samples) & (col("p_model") > 0)
    )
    safe_bets = select_safe_bets(
        eligible_quotes.withColumn("model_odds", fair_odds(col("p_model"))), threshold
    )
    quote_struct = struct(
        "quoted_at",
        (-col("book_odds")).alias("price"),
        "quote_id",
        "book_odds",
        "match_minute",
        "edge",
    )
    earliest_bets = (
        sorted_aggregate(safe_bets, BET_KEY, F.min(quote_struct).alias("first"))
        .select(*BET_KEY, "first.*")
        .drop("price")
    )
    won = col("outcome") == col("result")
    bets_with_result = earliest_bets.join(
        usable_matches.select(*MATCH_ID, "result"), list(MATCH_ID)
    )
    return bets_with_result.withColumns(
        {"won": won, "profit": unit_profit(won, col("book_odds"))}
    ).drop("result")


def compute_roi_by_phase(bets: DataFrame) -> DataFrame:
    """Compute expected and actual unit-stake ROI per rule, league and 15-minute phase starting at ``first_minute``."""
    minute = least("match_minute", lit(LAST_MINUTE))
    phase = (minute - (minute - 1) % PHASE_MINUTES).alias("first_minute")
    return bets.groupBy("bet_rule", "league", phase).agg(
        count("*").alias("bets"),
        count_if("won").alias("wins"),
        F.sum("profit").alias("profit"),
        avg("edge").alias("expected_roi"),
        avg("profit").alias("roi"),
    )


def extract_state_changes(incidents: DataFrame) -> DataFrame:
    """Extract match state changes from the incident log without a shuffle.

    Each row records that ``match_minute`` was reached by ``event_ts``. ``counter`` is the index of the
    ``STATE_COUNTERS`` entry to increment, or -1 for none. Few incidents share a minute, so pre-aggregating
    them would cost more than it saves.
    """
    codes = lit([COUNTER_CODES[name] for name in STATE_COUNTERS])
    counter_index = (
        (zeroifnull(array_position(codes, col("incident"))) - 1)
        .cast("tinyint")
        .alias("counter")
    )
    # The explode blocks predicate pushdown, so the null filter does not parse the timestamp again.
    event_ts = explode(array("event_ts")).alias("event_ts")
    return (
        extract_match_events(incidents)
        .select(*MATCH_ID, "match_minute", counter_index, event_ts)
        .dropna(subset=["event_ts"])
    )


def join_quotes_to_match_state(
    quotes: DataFrame, state_changes: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return deduplicated valid quotes from kick-off to the last incident, with the match state as of ``quoted_at``."""
    event_stats = state_changes.groupBy(*MATCH_ID).agg(
        F.max("event_ts").alias("last_ts"), count("*").alias("count")
    )
    event_stats = materialize(event_stats)
    match_intervals = matches.join(event_stats.drop("count"), list(MATCH_ID))
    matched_quotes = join_to_matches(
        valid_quotes(quotes).select(*QUOTE_COLUMNS), match_intervals
    )
    in_play_quotes = matched_quotes.filter(
        col("quoted_at").between(col("kickoff_ts"), col("last_ts"))
    )
    distinct_quotes = materialize(
        in_play_quotes.drop("kickoff_ts", "last_ts").distinct()
    )
    (max_quotes_per_match, n_quotes), (max_events_per_match, n_events) = (
        group_sizes.agg(zeroifnull(F.max("count")), zeroifnull(F.sum("count"))).first()
        for group_sizes in (distinct_quotes.groupBy(*MATCH_ID).count(), event_stats)
    )
    return as_of_join(
        distinct_quotes,
        state_changes.withColumnRenamed("event_ts", "quoted_at"),
        MATCH_ID,
        "quoted_at",
        sums=_state_increments(),
        maxima=["match_minute"],
        at_most=max_quotes_per_match + max_events_per_match,
        n_rows=n_quotes + n_events,
    )


def _state_increments() -> dict[str, Column]:
    """Map each of the ``STATE_COUNTERS`` to its increment for a row from ``extract_state_changes``."""
    return {
        name: (col("counter") == i).cast("bigint")
        for i, name in enumerate(STATE_COUNTERS)
    }


def _goal_difference() -> Column:
    return col("home_goals") - col("away_goals")


def _with_historical_outcomes(
    states: DataFrame, state_changes: DataFrame, results: DataFrame
) -> DataFrame:
    """Add outcome counts to each state, from matches in earlier seasons that were in the same state.

    Every match starts with +1 at lead 0, and each goal emits -1 for the old lead and +1 for the new one. The number
    of matches at a lead after a given minute is the running sum of these deltas, computed by an as-of join on the minute.
    """
    goal_events = state_changes.withColumns(_state_increments()).filter(
        _goal_difference() != 0
    )
    lead_changes = goal_events.groupBy(*MATCH_ID, "match_minute").agg(
        F.sum(_goal_difference()).alias("swing")
    )
    running_leads = (
        build_ordered_groups(lead_changes, MATCH_ID, ["match_minute"])
        .running({"after": col("swing")})
        .rows()
    )
    stacked_deltas = stack(
        lit(2), col("after"), lit(1), col("after") - col("swing"), lit(-1)
    )
    goal_deltas = join_to_matches(running_leads, results).select(
        "season_end", "result", "match_minute", stacked_deltas.alias("lead", "n")
    )
    initial_deltas = results.select("season_end", "result", lit(0), lit(0), lit(1))
    delta_aggs = (
        F.sum(when(col("result") == outcome, col("n"))).alias(name)
        for outcome, name in zip(OUTCOMES, _OUTCOME_COUNT_COLUMNS)
    )
    state_deltas = (
        goal_deltas.union(initial_deltas).groupBy(*_STATE_KEY).agg(*delta_aggs)
    )

    # Years have four digits, so the distinct values are few enough to collect to the driver.
    target_seasons = lit(
        [year for (year,) in states.select("season_end").distinct().collect()]
    ).cast("array<int>")
    historical_deltas = state_deltas.withColumn(
        "season_end",
        explode(F.filter(target_seasons, lambda year: year > col("season_end"))),
    )
    return as_of_join(
        states,
        historical_deltas,
        ["season_end", "lead"],
        "match_minute",
        sums=_OUTCOME_COUNT_COLUMNS,
    )
