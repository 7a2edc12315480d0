"""Streaming jobs that process match files and the incident feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from touchline.functions.elo import DEFAULT_ELO, EloParams
from touchline.functions.incidents import ATTACK_STEMS, SIDES, is_in_play, is_incident
from touchline.functions.time import time_bucket, seconds_between
from touchline.operators.matches import (
    LEAGUE_SEASON,
    LEAGUE_TEAM,
    MATCH_ID,
    MATCH_KEY,
    match_table,
    with_event_ts,
)
from touchline.operators.ratings import (
    SNAPSHOT_SCHEMA,
    resume_ratings,
    get_latest_ratings,
)
from touchline.operators.skew import skew_aware_join
from touchline.session import materialize, run_concurrently
from touchline.sources.filesystem import FileSystem
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.league_folders import LeagueFolders
from touchline.sources.match_files import (
    INCIDENT_TYPES,
    filter_accepted_lines,
    parse_lines,
    filter_rejected_lines,
    stream_new_files,
)
from touchline.sources.sinks import quarantine, write_batch_by_league
from touchline.sources.tables import to_ddl
from touchline.streaming.runner import run_foreach_batch, upsert_stream

SESSION_GAP_SECONDS = 20 * 60
_RATINGS_SCHEMA = "league string, team string, rating double, appearances bigint"
_SESSIONS_SCHEMA = "league string, match_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, n_rows bigint"


def ingest_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Ingest new files into an incident table partitioned by league, and quarantine rejected lines.

    Each batch writes to its own partitions, so a retry overwrites its rows instead of duplicating them.
    """
    folders = LeagueFolders.at(spark, data_dir)
    path = f"{folder}/incidents"
    FileSystem(spark, path).make_folder(path)

    def process_batch(files: DataFrame, batch_id: int) -> None:
        parsed_lines = materialize(parse_lines(folders.read(files)))
        run_concurrently(
            spark,
            lambda: write_batch_by_league(
                filter_accepted_lines(parsed_lines, "file_path"), path, batch_id
            ),
            lambda: quarantine(
                filter_rejected_lines(parsed_lines), folder, f"lines/batch={batch_id}"
            ),
        )

    run_foreach_batch(
        stream_new_files(spark, folders, f"{folder}/arrivals"), folder, process_batch
    )
    schema = {**INCIDENT_TYPES, "file_path": "string"}
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def maintain_match_table(
    incidents: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Maintain the match table by running the batch aggregation as a stream and upserting changed rows."""
    return upsert_stream(match_table(incidents), folder, "matches", MATCH_KEY, interval)


def maintain_ratings(
    incidents: DataFrame,
    folder: str,
    interval: str | None = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Incrementally maintain team ratings, including when late-arriving data changes a past result.

    Each batch replays only the affected leagues, starting from the end-of-season snapshot that precedes
    each league's earliest change.
    """
    spark = incidents.sparkSession
    result_updates = match_table(incidents).select(*MATCH_KEY, "result")
    results = KeyedTable(spark, f"{folder}/results", MATCH_KEY, result_updates.schema)
    snapshots = KeyedTable(
        spark, f"{folder}/season_ratings", LEAGUE_SEASON, SNAPSHOT_SCHEMA
    )
    ratings = KeyedTable(spark, f"{folder}/ratings", LEAGUE_TEAM, _RATINGS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        results.upsert(batch_df, load=batch_id)
        affected_leagues = batch_df.groupBy("league").agg(
            F.min("season").alias("since")
        )
        is_stale = col("season") >= col("since")
        valid_snapshots = (
            skew_aware_join(
                snapshots.read(before=batch_id), affected_leagues, ["league"]
            )
            .filter(~is_stale)
            .drop("since")
        )
        recent_results = results.read().filter(
            col("season") >= batch_df.agg(F.min("season")).first()[0]
        )
        results_to_replay = skew_aware_join(
            recent_results, affected_leagues, ["league"]
        ).filter(is_stale)
        new_snapshots = materialize(
            resume_ratings(valid_snapshots, results_to_replay, params)
        )
        run_concurrently(
            spark,
            lambda: snapshots.upsert(new_snapshots, load=batch_id),
            lambda: ratings.upsert(
                get_latest_ratings(valid_snapshots.unionByName(new_snapshots)),
                load=batch_id,
            ),
        )

    run_foreach_batch(result_updates, folder, process_batch, interval)
    return ratings.read()


def extract_live_events(incidents: DataFrame) -> DataFrame:
    """Return in-play incidents with a match id and a valid ``event_ts``. Team names are not checked."""
    in_play = incidents.filter(is_in_play() & col("match_id").isNotNull())
    return with_event_ts(in_play).filter(col("event_ts").isNotNull())


def maintain_attack_windows(
    incidents: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Count each side's attacks per match in ten-minute windows that slide every five minutes."""
    counts = (
        count_if(is_incident(ATTACK_STEMS, side)).alias(f"{side}_attacks")
        for side in SIDES
    )
    windows = (
        extract_live_events(incidents.filter(is_incident(ATTACK_STEMS)))
        .groupBy(*MATCH_ID, window("event_ts", "10 minutes", "5 minutes"))
        .agg(*counts)
        .select(
            *MATCH_ID,
            col("window.start").alias("window_start"),
            "home_attacks",
            "away_attacks",
        )
    )
    return upsert_stream(
        windows, folder, "attack_windows", [*MATCH_ID, "window_start"], interval
    )


def maintain_feed_sessions(
    incidents: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Sessionize each match's feed, starting a new session after a gap of more than 20 minutes.

    Spark's session windows require a watermark and would drop late rows that bridge a gap. Instead, each
    batch is pre-aggregated to one partial session per 20-minute time bucket and merged with the stored sessions.
    """
    sessions = KeyedTable(
        incidents.sparkSession, f"{folder}/sessions", MATCH_ID, _SESSIONS_SCHEMA
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        buckets = events.groupBy(
            *MATCH_ID, time_bucket(col("event_ts"), SESSION_GAP_SECONDS).alias("cell")
        ).agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count("*").alias("n_rows"),
        )
        partial_sessions = materialize(buckets.drop("cell"))
        stored_sessions = sessions.rows_of(partial_sessions, before=batch_id)
        sessions.upsert(
            _merge_sessions(stored_sessions.unionByName(partial_sessions)),
            load=batch_id,
        )

    run_foreach_batch(
        extract_live_events(incidents).select(*MATCH_ID, "event_ts"),
        folder,
        process_batch,
        interval,
    )
    return sessions.read()


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge sessions that overlap or are at most ``SESSION_GAP_SECONDS`` apart.

    The number of input rows per match is bounded by the time range covered, not by the event count.
    """
    match_window = Window.partitionBy(*MATCH_ID).orderBy("first_ts")
    prev_max_ts = F.max("last_ts").over(
        match_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_outage",
            seconds_between(prev_max_ts, col("first_ts")) > SESSION_GAP_SECONDS,
        )
        .withColumn("outages", count_if("after_outage").over(match_window))
        .groupBy(*MATCH_ID, "outages")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("outages")
    )
