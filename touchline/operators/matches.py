"""Aggregate incidents into the match table and unpivot matches to one row per side."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from touchline.functions.incidents import COUNTER_CODES, is_in_play
from touchline.functions.outcomes import league_points, match_result
from touchline.functions.time import parse_event_time, season_end_year, season_label
from touchline.operators.ordered import build_ordered_groups
from touchline.operators.skew import (
    broadcast_if_small,
    skew_aware_join,
    sorted_aggregate,
)
from touchline.session import materialize

MATCH_ID = ("league", "match_id")
TEAMS = ("home_team", "away_team")
MATCH_KEY = (*MATCH_ID, *TEAMS, "season")
MATCH_COLUMNS = (*MATCH_KEY, "kickoff_ts", *COUNTER_CODES, "result")
RESULT_COLUMNS = (*MATCH_KEY, "kickoff_ts", "result")
SCORE_COLUMNS = (*RESULT_COLUMNS, "home_goals", "away_goals")
LEAGUE_SEASON = ("league", "season")
LEAGUE_TEAM = ("league", "team")
KEY_ORDER = ("match_id", *TEAMS, "season")
UNREADABLE_TIME = "unreadable_time"

# Sort orders for replay. Match IDs are only roughly chronological, so predictions must use KICKOFF_ORDER.
SEASON_ORDER = ("season", "match_id", *TEAMS)
KICKOFF_ORDER = ("kickoff_ts", "match_id")


def union_events(*tables: DataFrame) -> DataFrame:
    """Union event tables by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def filter_in_play(incidents: DataFrame) -> DataFrame:
    """Return the incidents after kick-off. A match that never started has none."""
    return incidents.filter(is_in_play())


def with_event_ts(incidents: DataFrame) -> DataFrame:
    """Add ``event_ts``, the timestamp parsed from ``event_time``, or null if parsing fails."""
    return incidents.withColumn("event_ts", parse_event_time(col("event_time")))


def with_incident_flags(incidents: DataFrame) -> DataFrame:
    """Add a 0/1 indicator column per counter, set to 1 where the incident exactly matches the counter's code."""
    return incidents.withColumns(
        {
            name: col("incident").eqNullSafe(code).cast("int")
            for name, code in COUNTER_CODES.items()
        }
    )


def build_in_play_events(incidents: DataFrame) -> DataFrame:
    """Build the typed event table of in-play incidents with parsed timestamp, season and flags."""
    events = with_event_ts(filter_in_play(incidents)).withColumn(
        "season", season_label(col("event_ts"))
    )
    event_columns = (
        *MATCH_ID,
        *TEAMS,
        "event_ts",
        "season",
        "incident",
        "incident_number",
        "match_minute",
    )
    return with_incident_flags(events.select(*event_columns))


def _has_match_identifiers() -> Column:
    return (
        col("match_id").isNotNull()
        & col("home_team").isNotNull()
        & col("away_team").isNotNull()
    )


def extract_match_events(incidents: DataFrame) -> DataFrame:
    """Return in-play incidents with a non-null match ID and teams, adding a nullable ``event_ts``."""
    return with_event_ts(incidents.filter(is_in_play() & _has_match_identifiers()))


def aggregate_match_stats(events: DataFrame) -> DataFrame:
    """Aggregate ``extract_match_events`` rows into kick-off time and the 22 counters per match, teams and season.

    Uses a single shuffle with partial aggregation, in both batch and streaming. Events with a null timestamp
    form separate groups that are dropped afterwards; filtering first would parse each timestamp twice.
    """
    return _select_match_columns(
        _aggregate_counters(events).filter(col("kickoff_ts").isNotNull())
    )


def _aggregate_counters(events: DataFrame, *extra_keys: str) -> DataFrame:
    counters = (
        count_if(col("incident") == code).alias(name)
        for name, code in COUNTER_CODES.items()
    )
    return events.groupBy(
        *MATCH_ID,
        *TEAMS,
        season_end_year(col("event_ts")).alias("season_end"),
        *extra_keys,
    ).agg(F.min("event_ts").alias("kickoff_ts"), count("*").alias("n_rows"), *counters)


def _select_match_columns(event_counts: DataFrame) -> DataFrame:
    return event_counts.select(
        *MATCH_ID,
        *TEAMS,
        season_label(col("kickoff_ts")).alias("season"),
        "kickoff_ts",
        *COUNTER_CODES,
    )


def with_result(matches: DataFrame) -> DataFrame:
    return matches.withColumn(
        "result", match_result(col("home_goals"), col("away_goals"))
    )


def match_table(incidents: DataFrame) -> DataFrame:
    """Return one row per match, teams and season, with counters and result.

    Any in-play incident produces a match row, so an abandoned match keeps its last score.
    Incidents are not deduplicated before counting.
    """
    return with_result(aggregate_match_stats(extract_match_events(incidents)))


def build_match_table_with_rejects(incidents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the match table and the rejected in-play incidents, each with its rejection ``reason``.

    Both come from a single scan. Each distinct rejected row forms its own aggregation group,
    so it appears once, with its occurrence count in ``n_rows``.
    """
    reason = (
        when(col("event_time").isNull(), "missing_time")
        .when(col("event_ts").isNull(), UNREADABLE_TIME)
        .when(~_has_match_identifiers(), "missing_key")
        .otherwise("")
    )
    is_rejected = col("reason") != ""
    # Valid rows get placeholder values because null grouping keys would bypass Spark's fast aggregation hash map.
    placeholders = {
        "event_time": "",
        "incident": "",
        "incident_number": 0,
        "match_minute": 0,
    }
    reject_columns = {
        f"rejected_{name}": when(is_rejected, col(name)).otherwise(placeholder)
        for name, placeholder in placeholders.items()
    }
    events = (
        with_event_ts(filter_in_play(incidents))
        .withColumn("reason", reason)
        .withColumns(reject_columns)
    )
    event_counts = materialize(_aggregate_counters(events, "reason", *reject_columns))
    matches = with_result(_select_match_columns(event_counts.filter(~is_rejected)))
    rejects = event_counts.filter(is_rejected).withColumnsRenamed(
        dict(zip(reject_columns, placeholders))
    )
    return matches, rejects.select(*MATCH_ID, *TEAMS, *placeholders, "reason", "n_rows")


def filter_usable_matches(matches: DataFrame) -> DataFrame:
    """Return matches that are uniquely identified by league and match ID and have two different teams."""
    non_key_aggs = (
        any_value(name).alias(name) for name in matches.columns if name not in MATCH_ID
    )
    matches_by_id = sorted_aggregate(
        matches, MATCH_ID, count("*").alias("versions"), *non_key_aggs
    )
    return matches_by_id.filter(
        (col("versions") == 1) & (col("home_team") != col("away_team"))
    ).select(*matches.columns)


def filter_unusable_matches(matches: DataFrame) -> DataFrame:
    """Return the rows excluded by ``filter_usable_matches``, with the rejection ``reason``."""
    duplicate_keys = matches.groupBy(*MATCH_ID).count().filter(col("count") > 1)
    reason = when(col("count").isNotNull(), "split_match").when(
        col("home_team") == col("away_team"), "team_plays_itself"
    )
    matches_with_reason = skew_aware_join(
        matches, duplicate_keys, MATCH_ID, "left"
    ).select(*matches.columns, reason.alias("reason"))
    return matches_with_reason.filter(col("reason").isNotNull())


def join_to_matches(
    feed: DataFrame, matches: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a feed (quotes, forecasts, bets) to ``matches`` on league and match ID.

    Neither side is broadcast: both grow with the data, and a feed with many duplicates is far larger
    in memory than on disk. Spark splits the rows of a skewed match across several tasks.
    """
    return skew_aware_join(feed, matches.hint("merge"), MATCH_ID, how)


def filter_by_matches(feed: DataFrame, matches: DataFrame) -> DataFrame:
    """Semi-join a feed to a materialized set of matches, which is broadcast if small to filter before any shuffle.

    Match IDs increase over time, so filtering on their range also lets Parquet skip most of the feed's history.
    """
    min_id, max_id = matches.agg(F.min("match_id"), F.max("match_id")).first()
    pruned_feed = feed.filter(col("match_id").between(min_id, max_id))
    return skew_aware_join(
        pruned_feed, broadcast_if_small(matches.select(*MATCH_ID)), MATCH_ID, "semi"
    )


def rename_teams(matches: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Normalize team names in the match table, mapping each ``team`` in ``team_aliases`` to its ``usual_name``.

    Rows that share a key after renaming are merged into one match. ``source_rows`` counts those rows, and
    ``renamed`` indicates whether a name changed in any of them.
    """
    renamed = matches.withColumn("renamed", lit(False))
    for side in TEAMS:
        name_lookup = team_aliases.select(
            "league", col("team").alias(side), "usual_name"
        )
        is_renamed = col("usual_name") != col(side)
        column_updates = {
            side: coalesce("usual_name", side),
            "renamed": col("renamed") | is_renamed,
        }
        renamed = (
            skew_aware_join(renamed, name_lookup, ["league", side], "left")
            .withColumns(column_updates)
            .drop("usual_name")
        )
    merged = renamed.groupBy(*MATCH_KEY).agg(
        F.min("kickoff_ts").alias("kickoff_ts"),
        *(F.sum(name).alias(name) for name in COUNTER_CODES),
        count("*").alias("source_rows"),
        (count_if("renamed") > 0).alias("renamed"),
    )
    return with_result(merged).select(*MATCH_COLUMNS, "source_rows", "renamed")


def unpivot_team_sides(matches: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Unpivot each match into two rows, one per team.

    Besides ``side``, ``team``, ``goal_diff`` and ``points``, each row has ``<measure>_for`` and
    ``<measure>_against`` for goals and for each requested pair of home and away columns.
    """
    measure_names = list(dict.fromkeys(["goals", *measures]))

    def build_side_struct(side: str, opponent_side: str) -> Column:
        return struct(
            lit(side).alias("side"),
            col(f"{side}_team").alias("team"),
            *(col(f"{side}_{name}").alias(f"{name}_for") for name in measure_names),
            *(
                col(f"{opponent_side}_{name}").alias(f"{name}_against")
                for name in measure_names
            ),
        )

    exploded_sides = inline(
        array(build_side_struct("home", "away"), build_side_struct("away", "home"))
    )
    goal_diff = col("goals_for") - col("goals_against")
    sides = matches.select(*MATCH_ID, "season", "kickoff_ts", "result", exploded_sides)
    return sides.withColumns(
        {"goal_diff": goal_diff, "points": league_points(goal_diff)}
    )


def match_order(matches: DataFrame, order: Sequence[str] = SEASON_ORDER) -> DataFrame:
    """Add ``match_no``, the 1-based position of each match in its league's replay order."""
    return (
        build_ordered_groups(matches, ["league"], order)
        .running({"match_no": lit(1)})
        .rows()
    )


def filter_season(matches: DataFrame, season: str) -> DataFrame:
    """Return one season's matches. Compute ratings before filtering, as they depend on earlier seasons."""
    return matches.filter(col("season") == season)


def get_first_matches(matches: DataFrame, limit: int = 400) -> DataFrame:
    """Return the first ``limit`` matches in key order across all leagues, numbered by ``row_no``."""
    order = (*KEY_ORDER, "league")
    sorted_matches = sort_array(
        collect_list(struct(*order, struct(*matches.columns).alias("match")))
    )
    numbered_matches = (
        matches.orderBy(*order)
        .limit(limit)
        .agg(sorted_matches.alias("rows"))
        .select(posexplode("rows"))
    )
    return numbered_matches.select((col("pos") + 1).alias("row_no"), "col.match.*")


def get_distinct_seasons(matches: DataFrame) -> DataFrame:
    """Return each league's seasons, numbered by first appearance in key order."""
    seasons = matches.groupBy(*LEAGUE_SEASON).agg(
        F.min(struct(*KEY_ORDER)).alias("first_match"), count("*").alias("matches")
    )
    season_no = row_number().over(Window.partitionBy("league").orderBy("first_match"))
    first_match_id = col("first_match.match_id").alias("first_match_id")
    return seasons.select(
        *LEAGUE_SEASON, season_no.alias("season_no"), first_match_id, "matches"
    )
