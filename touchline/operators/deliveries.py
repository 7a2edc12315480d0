"""Upsert logic for delivered match files: select the latest file per match and detect changed match rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from touchline.functions.incidents import COUNTER_CODES, GOAL_STEMS, is_incident
from touchline.operators.matches import MATCH_ID, MATCH_KEY
from touchline.operators.skew import skew_aware_join
from touchline.sources.match_files import filter_accepted_lines, filter_rejected_lines

# Lineage columns of a stored incident. Compared as a struct, the greater origin is the newer version.
ORIGIN_COLUMNS = ("delivered_at", "file_path")


def _get_latest_origin(lines: DataFrame, alias: str) -> DataFrame:
    return lines.groupBy(*MATCH_ID).agg(F.max(struct(*ORIGIN_COLUMNS)).alias(alias))


def _filter_mergeable_lines(lines: DataFrame) -> DataFrame:
    return filter_accepted_lines(lines, *ORIGIN_COLUMNS).filter(
        col("match_id").isNotNull()
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return each delivered match's accepted lines from the latest file that contains any."""
    candidates = _filter_mergeable_lines(lines)
    joined = skew_aware_join(
        candidates, _get_latest_origin(candidates, "winner"), MATCH_ID
    )
    return joined.filter(struct(*ORIGIN_COLUMNS) == col("winner")).drop("winner")


def get_unmergeable_lines(lines: DataFrame) -> DataFrame:
    """Return rejected lines, plus accepted lines without a match id (serialised as JSON)."""
    missing_id_lines = filter_accepted_lines(lines, "file_path").filter(
        col("match_id").isNull()
    )
    line_json = to_json(struct(*missing_id_lines.drop("file_path").columns))
    rejects = missing_id_lines.select(
        "file_path",
        line_json.alias("line"),
        lit("missing_match_id").alias("reject_reason"),
    )
    return filter_rejected_lines(lines).unionByName(rejects)


def filter_newer_than_stored(
    latest_lines: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Drop lines whose match is already in ``delivered`` from the same or a newer file."""
    stored_origins = _get_latest_origin(delivered, "stored")
    joined = skew_aware_join(latest_lines, stored_origins, MATCH_ID, "left")
    return joined.filter(
        col("stored").isNull() | (struct(*ORIGIN_COLUMNS) > col("stored"))
    ).drop("stored")


def summarise_merge(archive: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the merge action, current row counts and source file for each match in the store.

    The store is ``archive`` with the ``delivered`` matches upserted into it. Aggregating each side
    before the join shuffles matches instead of incidents.
    """

    def count_rows(incidents: DataFrame, alias: str, *extra_keys: str) -> DataFrame:
        counts = struct(
            count("*").alias("n_rows"),
            count_if(is_incident(GOAL_STEMS)).alias("goal_rows"),
        )
        return (
            incidents.filter(col("match_id").isNotNull())
            .groupBy(*MATCH_ID, *extra_keys)
            .agg(counts.alias(alias))
        )

    joined = count_rows(archive, "old").join(
        count_rows(delivered, "new", "file_path"), list(MATCH_ID), "full"
    )
    action = (
        when(col("new").isNull(), "kept")
        .when(col("old").isNull(), "inserted")
        .otherwise("replaced")
    )
    merged = joined.withColumn("now", coalesce("new", "old"))
    return merged.select(*MATCH_ID, action.alias("merge_action"), "now.*", "file_path")


def diff_matches(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return inserted, deleted and updated match rows with their old and new scores."""
    tracked_fields = struct("kickoff_ts", *COUNTER_CODES, "result")
    joined = old.select(*MATCH_KEY, tracked_fields.alias("old")).join(
        new.select(*MATCH_KEY, tracked_fields.alias("new")), list(MATCH_KEY), "full"
    )
    change_kind = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    scores = (
        col(f"{version}.{name}").alias(f"{version}_{name}")
        for version in ("old", "new")
        for name in ("home_goals", "away_goals", "result")
    )
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        *MATCH_KEY, change_kind.alias("change_kind"), *scores
    )
