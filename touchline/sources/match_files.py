"""Read and parse raw match files: one CSV file per match, at ``<league>/<name>.csv``.

Files arrive either in league folders or as a delivery table with one row per file. Both sources are
loaded as rows of ``file_path`` and ``file_text`` and then go through the same line parser.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode_outer,
    get,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from touchline.functions.csv import is_well_quoted, parse_integer, split_fields, unquote
from touchline.operators.skew import skew_aware_join
from touchline.session import materialize
from touchline.sources.filesystem import FileSystem, escape_glob
from touchline.sources.league_folders import PIECE_BYTES, LeagueFolders, lay_out
from touchline.sources.tables import SCHEMAS, get_batch_limit, file_stream_reader

DEFAULT_LEAGUES = ("ENG", "FRA", "SPA")

# Maps the feed's header names, in their usual order, to output column names.
FEED_COLUMNS = {
    "RBallID": "match_id",
    "HomeTeam": "home_team",
    "AwayTeam": "away_team",
    "Timestamp": "event_time",
    "Incident": "incident",
    "IncidentNumber": "incident_number",
    "Minute": "match_minute",
}

INCIDENT_TYPES = SCHEMAS["incidents"]
INCIDENT_COLUMNS = tuple(INCIDENT_TYPES)
_INTEGER_COLUMNS = [
    name for name in FEED_COLUMNS.values() if INCIDENT_TYPES[name] != "string"
]
INTEGER_HEADERS = [
    header for header, name in FEED_COLUMNS.items() if name in _INTEGER_COLUMNS
]

# Matches an optional byte-order mark and any leading empty lines, then captures the header line.
_HEADER_PATTERN = r"\A\uFEFF?(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"


def is_match_file(file_path: Column) -> Column:
    """Return whether the path is exactly ``<league>/<name>.csv``."""
    return file_path.rlike(r"\A[^/]+/[^/]+\.csv\z")


def extract_league(file_path: Column) -> Column:
    return substring_index(file_path, "/", 1)


def header_line() -> Column:
    """Return the first non-empty line of ``file_text``, without the byte-order mark."""
    return regexp_extract("file_text", _HEADER_PATTERN, 1)


def data_lines() -> Column:
    """Return the lines of ``file_text`` after the header, including empty lines."""
    return split(
        replace(
            regexp_replace("file_text", _HEADER_PATTERN, ""), lit("\r\n"), lit("\n")
        ),
        "\n",
    )


def feed_column_positions() -> Column:
    """Return the 1-based position in ``header`` of each name in ``FEED_COLUMNS``, or 0 if it is missing."""
    return array(*(array_position("header", name).cast("int") for name in FEED_COLUMNS))


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's column names as ``header`` and its ``feed_column_positions`` as ``places``."""
    line = header_line()
    names = when(line == "", array().cast("array<string>")).otherwise(
        transform(split_fields(line), unquote)
    )
    return files.withColumn("header", names).withColumn(
        "places", feed_column_positions()
    )


def parse_lines(files: DataFrame, keep_fields: bool = False) -> DataFrame:
    """Parse the match files in ``files`` into one row per data line, mapping columns by each file's header.

    The result has the incident columns and all columns of ``files`` except ``file_text``. Rejected lines
    also have a ``reject_reason`` and the raw ``line``. An unreadable file (null text) produces one
    rejected row. Set ``keep_fields`` to include the ``header`` and each line's raw ``fields``.
    """
    passthrough_cols = [name for name in files.columns if name != "file_text"] + [
        "header"
    ] * keep_fields
    lines = (
        with_header(files.filter(is_match_file(col("file_path"))))
        .select(
            *passthrough_cols,
            "places",
            size("header").alias("width"),
            data_lines().alias("lines"),
        )
        .select(
            *passthrough_cols, "places", "width", explode_outer("lines").alias("line")
        )
        .filter(~col("line").eqNullSafe(""))
        .withColumns(
            {
                "league": extract_league(col("file_path")),
                "fields": split_fields(col("line")),
            }
        )
    )
    reject_reason = (
        when(col("line").isNull(), "unreadable_file")
        .when(~is_well_quoted(col("line"), col("fields")), "unclosed_quote")
        .when(size("fields") > col("width"), "too_many_fields")
    )
    return parse_fields(
        lines,
        passthrough_cols + ["fields"] * keep_fields,
        reject_reason,
        unquote,
        parse_integer,
    )


def parse_fields(
    lines: DataFrame,
    passthrough_cols: Sequence[str],
    reject_reason: Column,
    parse_text: Callable[[Column], Column],
    parse_number: Callable[[Column, str], Column],
) -> DataFrame:
    """Extract the incident columns from ``fields`` using the positions in ``places``.

    ``reject_reason`` must be a ``when`` chain; it is extended with checks for invalid integers.
    """
    raw_cols = {
        name: get("fields", col("places")[i] - 1)
        for i, name in enumerate(FEED_COLUMNS.values())
    }
    parsed_cols = {
        f"parsed_{name}": parse_number(col(name), INCIDENT_TYPES[name])
        for name in _INTEGER_COLUMNS
    }
    for name in _INTEGER_COLUMNS:
        reject_reason = reject_reason.when(
            col(name).isNotNull() & col(f"parsed_{name}").isNull(), f"bad_{name}"
        )
    record = struct(
        "league",
        *(
            col(f"parsed_{name}" if name in _INTEGER_COLUMNS else name).alias(name)
            for name in raw_cols
        ),
        "reject_reason",
        when(col("reject_reason").isNotNull(), col("line")).alias("line"),
    )
    # The inline generator blocks predicate pushdown, so downstream filters do not split each line again.
    return (
        lines.withColumns(raw_cols)
        .withColumns({name: parse_text(col(name)) for name in raw_cols})
        .withColumns(parsed_cols)
        .withColumn("reject_reason", reject_reason)
        .select(*passthrough_cols, inline(array(record)))
    )


def filter_accepted_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the accepted lines with the incident columns followed by ``passthrough_cols``."""
    return lines.filter(col("reject_reason").isNull()).select(
        *INCIDENT_COLUMNS, *passthrough_cols
    )


def filter_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their file path and reject reason."""
    return lines.filter(col("reject_reason").isNotNull()).select(
        "file_path", "line", "reject_reason"
    )


def list_match_files(
    spark: SparkSession, data_dir: str, leagues: Sequence[str]
) -> tuple[LeagueFolders, DataFrame]:
    """Return the league folders and a non-recursive listing of the CSV files for ``leagues``.

    Raises ``FileNotFoundError`` if any league has no CSV files.
    """
    folders = LeagueFolders.at(spark, data_dir)
    files = folders.list_files(spark, leagues)
    found_leagues = {
        league
        for (league,) in files.select(extract_league(col("file_path")))
        .distinct()
        .collect()
    }
    if missing_leagues := [league for league in leagues if league not in found_leagues]:
        raise FileNotFoundError(
            f"In {data_dir}, the folders of {missing_leagues} are missing or hold no CSV file"
        )
    return folders, files


def read_file_texts(
    spark: SparkSession,
    data_dir: str,
    leagues: Sequence[str] = DEFAULT_LEAGUES,
    chunk_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Read the text of every file returned by ``list_match_files``, in chunks."""
    folders, files = list_match_files(spark, data_dir, leagues)
    return folders.read(files, chunk_bytes)


def read_match_files(
    spark: SparkSession,
    data_dir: str,
    leagues: Sequence[str] = DEFAULT_LEAGUES,
    chunk_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Read and parse every CSV file directly inside the folders of ``leagues``."""
    return parse_lines(read_file_texts(spark, data_dir, leagues, chunk_bytes))


def read_delivery_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all league folders as a delivery table, using each file's modification time as ``delivered_at``."""
    folders = LeagueFolders.at(spark, data_dir)
    files = folders.list_files(spark, folders.leagues())
    delivery_times = files.select("file_path", col("modified_at").alias("delivered_at"))
    return skew_aware_join(folders.read(files), delivery_times, ["file_path"])


def stream_new_files(
    spark: SparkSession, folders: LeagueFolders, log_dir: str
) -> DataFrame:
    """Return a stream that lists each new file in the league folders exactly once.

    Spark's file source skips some file names, so new files are first appended to a manifest table at
    ``log_dir``, with one part file per size-bounded batch. The file source then streams that table.
    """
    FileSystem(spark, log_dir).make_folder(log_dir)
    files = folders.list_files(spark, folders.leagues())
    new_files = materialize(
        files.join(
            spark.read.schema(files.schema).parquet(escape_glob(log_dir)),
            "file_path",
            "anti",
        )
    )
    n_files, n_bytes = new_files.agg(count("*"), F.sum("size")).first()
    if n_files:
        n_batches = min(n_files, math.ceil((n_bytes or 1) / get_batch_limit(spark)))
        new_files.repartitionByRange(n_batches, "modified_at", "file_path").write.mode(
            "append"
        ).parquet(log_dir)
    return (
        file_stream_reader(spark)
        .option("maxFilesPerTrigger", 1)
        .schema(files.schema)
        .parquet(escape_glob(log_dir))
    )


def unpack_delivery(files: DataFrame, data_dir: str) -> list[str]:
    """Write a delivery table as individual files under ``data_dir`` and return the leagues with match files."""
    written = lay_out(files, data_dir).filter(is_match_file(col("file_path")))
    return sorted(
        league
        for (league,) in written.select(extract_league(col("file_path")))
        .distinct()
        .collect()
    )
