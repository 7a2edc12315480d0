"""Combined tables that keep every column of the match files, so that each league has its own header."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    inline,
    left,
    length,
    lit,
    posexplode,
    replace,
    row_number,
    sort_array,
    struct,
    transform,
    try_url_decode,
    when,
)

from touchline.functions.csv import format_quoted_line, unquote
from touchline.operators.batches import iter_keyed_rows
from touchline.operators.skew import broadcast_if_small, skew_aware_join
from touchline.session import materialize
from touchline.sources.combined import SUFFIX, publish_tables, table_name
from touchline.sources.filesystem import FileSystem, escape_file_name
from touchline.sources.league_folders import LeagueFolders
from touchline.sources.match_files import (
    INTEGER_HEADERS,
    is_match_file,
    extract_league,
    parse_lines,
    with_header,
)
from touchline.sources.task_files import create_file


def get_league_columns(files_df: DataFrame) -> DataFrame:
    """List each league's columns with their order of first appearance (``column_no``) and file count (``files``)."""
    headers_df = (
        with_header(files_df.filter(is_match_file(col("file_path"))))
        .select("file_path", "header")
        .distinct()
    )
    names_df = headers_df.select(
        "file_path", posexplode(array_distinct("header")).alias("place", "column_name")
    ).dropna()
    columns_df = names_df.groupBy(
        extract_league(col("file_path")).alias("league"), "column_name"
    ).agg(F.min(struct("file_path", "place")).alias("first"), count("*").alias("files"))
    column_no = row_number().over(Window.partitionBy("league").orderBy("first"))
    return columns_df.select(
        "league", "column_name", column_no.alias("column_no"), "files"
    )


def write_all_columns(
    lines_df: DataFrame,
    columns_df: DataFrame,
    output_dir: str,
    leagues: Sequence[str],
    names: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Write combined tables like ``write_combined``, keeping every column. A single job writes all leagues.

    ``lines_df`` must be parsed with ``keep_fields=True``; ``columns_df`` comes from ``get_league_columns``.
    """

    def extract_field(name: Column) -> Column:
        text = unquote(get("fields", array_position("header", name).cast("int") - 1))
        return when(
            name.isin(INTEGER_HEADERS), text.try_cast("bigint").cast("string")
        ).otherwise(text)

    ordered_names = sort_array(collect_list(struct("column_no", "column_name")))[
        "column_name"
    ]
    headers_df = (
        columns_df.groupBy("league")
        .agg(ordered_names.alias("names"))
        .withColumn("head", format_quoted_line(col("names")))
    )
    accepted_df = skew_aware_join(
        lines_df.filter(col("reject_reason").isNull()),
        broadcast_if_small(headers_df),
        ["league"],
    )
    output_df = accepted_df.select(
        "league",
        "head",
        format_quoted_line(transform("names", extract_field)).alias("line"),
    )
    output_df = output_df.unionByName(
        headers_df.select("league", "head", lit("").alias("line"))
    )
    # Checkpoint so that a retried task writes the same rows to the same file.
    output_df = materialize(
        output_df.select(
            "league", *(col(name).cast("binary") for name in ("head", "line"))
        )
    )

    filesystem = FileSystem(lines_df.sparkSession, output_dir)
    with filesystem.staging_folder(filesystem.qualified(output_dir)) as staging_dir:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_name = f"part-{TaskContext.get().partitionId():05d}.csv"
            for (league, header), league_rows in groupby(
                iter_keyed_rows(batches, ["league", "head"], ["line"]), itemgetter(0)
            ):
                with create_file(
                    f"{staging_dir}/{escape_file_name(league)}/{file_name}"
                ) as file:
                    file.write(header)
                    file.writelines(line for _, line in league_rows)
                yield pa.record_batch({"league": [league]})

        written_leagues = (
            output_df.sortWithinPartitions("league")
            .mapInArrow(write_partition, "league string")
            .distinct()
            .collect()
        )
        staged_paths = {
            league: f"{staging_dir}/{escape_file_name(league)}"
            for (league,) in written_leagues
        }
        return publish_tables(
            filesystem,
            staging_dir,
            staged_paths,
            output_dir,
            leagues,
            names,
            empty_table=b"",
        )


def profile_columns(
    spark: SparkSession, folder: str, leagues: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows``, ``filled_rows`` and ``distinct_values`` per column of each non-empty league table."""
    tables = LeagueFolders(
        FileSystem(spark, folder).qualified(folder), has_safe_names=False
    )
    lines_df = parse_lines(
        tables.read(tables.list_files(spark, list(map(table_name, leagues)))),
        keep_fields=True,
    )
    encoded_league = replace(
        left("league", length("league") - len(SUFFIX)), lit("+"), lit("%2B")
    )
    league = coalesce(try_url_decode(encoded_league), lit("")).alias("league")
    fields_df = lines_df.select(league, inline(arrays_zip("header", "fields")))
    values_df = fields_df.select(
        "league",
        col("header").alias("column_name"),
        unquote(col("fields")).alias("value"),
    )
    return values_df.groupBy("league", "column_name").agg(
        count("*").alias("n_rows"),
        count("value").alias("filled_rows"),
        count_distinct("value").alias("distinct_values"),
    )
