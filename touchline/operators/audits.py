"""Data-quality reports on delivered files and on the incident feed."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_sort,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    nullif,
    pmod,
    regexp_replace,
    sha2,
    size,
    struct,
    translate,
    trim,
    when,
    zeroifnull,
)

from touchline.functions.incidents import (
    CALLED_OFF,
    GOAL_STEMS,
    SIDES,
    counter_name,
    is_counted,
    is_in_play,
    is_incident,
)
from touchline.functions.outcomes import match_result
from touchline.functions.time import parse_event_time, season_label
from touchline.operators.matches import (
    LEAGUE_TEAM,
    MATCH_ID,
    MATCH_KEY,
    TEAMS,
    extract_match_events,
)
from touchline.operators.skew import skew_aware_join, sorted_aggregate
from touchline.session import materialize
from touchline.sources.match_files import (
    FEED_COLUMNS,
    INCIDENT_COLUMNS,
    is_match_file,
    extract_league,
    parse_lines,
    with_header,
)

_NUMBERS_PER_BLOCK = 32


def _weighted_count_if(condition: Column) -> Column:
    """Count the original rows that meet ``condition`` by summing ``count`` over deduplicated rows."""
    return F.sum(when(condition, col("count")).otherwise(0))


def audit_match_files(files: DataFrame) -> DataFrame:
    """Report each delivered file's status, row counts, header drift and the file it duplicates, if any."""
    files = files.select("file_path", "file_text")
    is_ingested = is_match_file(col("file_path"))
    column_positions = array_remove("places", 0)
    unknown_cols = F.filter(
        "header", lambda name: name.isNull() | ~name.isin(*FEED_COLUMNS)
    )
    headers = with_header(files.filter(is_ingested)).select(
        "file_path",
        extract_league(col("file_path")).alias("league"),
        sha2("file_text", 256).alias("digest"),
        (len(FEED_COLUMNS) - size(column_positions)).alias("missing_columns"),
        size(unknown_cols).alias("unknown_columns"),
        (column_positions != array_sort(column_positions)).alias("reordered"),
    )
    headers = materialize(headers)
    originals = headers.groupBy("league", "digest").agg(
        F.min("file_path").alias("original")
    )
    line_counts = (
        parse_lines(files)
        .groupBy("file_path")
        .agg(
            count_if(col("reject_reason").isNull()).alias("accepted_rows"),
            count("reject_reason").alias("rejected_rows"),
        )
    )
    status = (
        when(col("rejected_rows") > 0, "damaged")
        .when(col("accepted_rows") > 0, "ok")
        .otherwise("empty")
    )
    ingested = (
        skew_aware_join(headers, originals, ["league", "digest"])
        .join(line_counts, "file_path", "left")
        .fillna(0, ["accepted_rows", "rejected_rows"])
        .select(
            "file_path",
            status.alias("verdict"),
            "accepted_rows",
            "rejected_rows",
            "missing_columns",
            "unknown_columns",
            "reordered",
            nullif("original", "file_path").alias("copy_of"),
        )
    )
    ignored = files.filter(~is_ingested).select(
        "file_path", lit("ignored").alias("verdict")
    )
    return ingested.unionByName(ignored, allowMissingColumns=True)


def audit_incident_feed(incidents: DataFrame) -> DataFrame:
    """Report defects that distort each match's counters: duplicates, gaps, bad times, name conflicts, call-offs.

    The log is first reduced to one bitmap per block of incident numbers. Duplicate rows and reused numbers
    can only occur in blocks with more rows than set bits, so only rows in those blocks are compared.
    """
    block = coalesce(floor(col("incident_number") / _NUMBERS_PER_BLOCK), lit(-1))
    log = incidents.filter(col("match_id").isNotNull()).withColumn("block", block)
    partial_stats = materialize(_aggregate_incident_blocks(log))

    agg_exprs = [
        F.sum(name).alias(name) for name in ("n_rows", "in_play_rows", "bad_time_rows")
    ]
    agg_exprs += [F.max(name).alias(name) for name in ("called_off", "top_number")]
    distinct_numbers = zeroifnull(bit_count(bit_or("number_bits"))).alias("numbers")
    blocks = partial_stats.groupBy(*MATCH_ID, "block").agg(*agg_exprs, distinct_numbers)

    expected_count = greatest(F.max("top_number") + 1, lit(0))
    actual_count = F.sum(when(col("block") >= 0, col("numbers")).otherwise(0))
    matches = blocks.groupBy(*MATCH_ID).agg(
        *agg_exprs, (expected_count - actual_count).alias("missing_numbers")
    )
    team_pair_counts = partial_stats.groupBy(*MATCH_ID).agg(
        count_distinct(*TEAMS).alias("team_pairs")
    )
    candidate_blocks = blocks.filter(col("n_rows") > col("numbers")).select(
        *MATCH_ID, "block"
    )
    duplicate_counts = _count_duplicates(
        skew_aware_join(log, candidate_blocks, candidate_blocks.columns, "semi")
    )

    count_cols = [
        "n_rows",
        "in_play_rows",
        "repeated_rows",
        "bad_time_rows",
        "missing_numbers",
        "reused_numbers",
    ]
    report = matches.join(team_pair_counts, list(MATCH_ID)).join(
        duplicate_counts, list(MATCH_ID), "left"
    )
    return report.fillna(0, count_cols).select(
        *MATCH_ID, *count_cols, "team_pairs", "called_off"
    )


def _aggregate_incident_blocks(log: DataFrame) -> DataFrame:
    """Aggregate row counts and a bitmap of incident numbers per match, team pair and block."""
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("incident_number", _NUMBERS_PER_BLOCK)
    )
    return log.groupBy(*MATCH_ID, "block", *TEAMS).agg(
        count("*").alias("n_rows"),
        count_if(is_in_play()).alias("in_play_rows"),
        count_if(parse_event_time(col("event_time")).isNull()).alias("bad_time_rows"),
        bool_or(col("incident").eqNullSafe(CALLED_OFF)).alias("called_off"),
        F.max("incident_number").cast("bigint").alias("top_number"),
        bit_or(bit).alias("number_bits"),
    )


def _count_duplicates(incidents: DataFrame) -> DataFrame:
    """Count duplicates (``repeated_rows``) and numbers shared by different incidents (``reused_numbers``) per match."""
    number_stats = sorted_aggregate(
        incidents.groupBy(*INCIDENT_COLUMNS).count(),
        [*MATCH_ID, "incident_number"],
        F.sum(col("count") - 1).alias("repeats"),
        (F.min("incident") != F.max("incident")).alias("reused"),
    )
    return number_stats.groupBy(*MATCH_ID).agg(
        F.sum("repeats").alias("repeated_rows"),
        count_if(col("incident_number").isNotNull() & col("reused")).alias(
            "reused_numbers"
        ),
    )


def incident_vocabulary(incidents: DataFrame) -> DataFrame:
    """Report each incident value's frequency and counter, flagging those uncounted only due to case or padding."""
    incident = col("incident")
    normalised = translate(trim(incident), ascii_lowercase, ascii_uppercase)
    return (
        incidents.filter(incident.isNotNull())
        .groupBy("incident", *MATCH_ID)
        .agg(count("*").alias("n_rows"), count_if(is_in_play()).alias("in_play_rows"))
        .groupBy("incident")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "in_play_rows")),
            count("match_id").alias("matches")
        )
        .withColumns(
            {
                "counter_name": counter_name(incident),
                "near_miss": ~is_counted(incident) & is_counted(normalised),
            }
        )
    )


def duplicate_row_impact(incidents: DataFrame) -> DataFrame:
    """Return matches whose counters are inflated by duplicate rows, with scores before and after deduplication."""
    row_counts = (
        incidents.filter(is_in_play() & is_counted(col("incident")))
        .groupBy(*INCIDENT_COLUMNS)
        .count()
    )
    raw_goals = [_weighted_count_if(is_incident(GOAL_STEMS, side)) for side in SIDES]
    distinct_goals = [count_if(is_incident(GOAL_STEMS, side)) for side in SIDES]
    scores = (
        value.alias(prefix + name)
        for prefix, goals in (("", raw_goals), ("distinct_", distinct_goals))
        for name, value in zip(
            ("home_goals", "away_goals", "result"), (*goals, match_result(*goals))
        )
    )
    return (
        extract_match_events(
            row_counts.filter((col("count") > 1) | is_incident(GOAL_STEMS))
        )
        .withColumn("season", season_label(col("event_ts")))
        .groupBy(*MATCH_KEY)
        .agg(
            F.sum(when(col("season").isNotNull(), col("count") - 1)).alias("surplus"),
            *scores
        )
        .filter(col("surplus") > 0)
    )


def find_team_name_variants(matches: DataFrame) -> DataFrame:
    """Find team names that differ only in case, whitespace or Unicode form.

    Teams are keyed by name, so each variant accumulates its own rating and form.
    ``usual_name`` is the variant with the most ``appearances``.
    """
    appearances = matches.select("league", explode(array(*TEAMS)).alias("team"))
    normalised_name = collate(trim(regexp_replace("team", r"\s+", " ")), "UNICODE_CI")
    names = materialize(
        appearances.groupBy(*LEAGUE_TEAM).agg(count("*").alias("appearances"))
    ).withColumn("name", normalised_name)
    canonical_name = min_by("team", struct(-col("appearances"), "team"))
    clubs = names.groupBy("league", "name").agg(
        canonical_name.alias("usual_name"), count("*").alias("spellings")
    )
    return names.join(clubs.filter(col("spellings") > 1), ["league", "name"]).drop(
        "name"
    )
