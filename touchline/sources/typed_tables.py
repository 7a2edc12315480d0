"""Merged league tables in Parquet, with type inference for extra columns that the feed does not declare."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    input_file_name,
    left,
    length,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    substring_index,
    transform,
)

from touchline.functions import csv
from touchline.functions.value_types import STRING_TYPE, common_type, infer_value_type
from touchline.session import map_concurrently, save_step
from touchline.sources.all_columns import get_league_columns
from touchline.sources.filesystem import (
    FileSystem,
    escape_glob,
    unescape_file_name,
    escape_file_name,
)
from touchline.sources.match_files import FEED_COLUMNS

SUFFIX = "_combined.parquet"
_COLUMN_STATS_SCHEMA = (
    "league string, column_name string, filled_rows bigint, total double"
)
# Sum integers as decimals to avoid precision loss and overflow.
_SUM_CAST_TYPES = {"boolean": "int", "bigint": "decimal(28,0)", "double": "double"}

# The (name, type) pairs of a table's extra columns.
Layout = tuple[tuple[str, str], ...]


def with_extra_values(lines: DataFrame) -> DataFrame:
    """Replace ``header`` and ``fields`` with ``further``, a map from each extra column's name to its string value."""

    def get_field_value(name: Column) -> Column:
        return csv.unquote(
            get("fields", array_position("header", name).cast("int") - 1)
        )

    with_names = lines.withColumn(
        "further", array_except(array_compact("header"), lit(list(FEED_COLUMNS)))
    )
    with_values = with_names.withColumn(
        "further", map_from_arrays("further", transform("further", get_field_value))
    )
    return with_values.drop("header", "fields")


def infer_types(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Infer a ``column_type`` for each league and extra ``column_name`` in the headers of ``files``.

    Uses the common type of the column's values in ``rows`` (the output of ``with_extra_values``),
    falling back to string if the column has no values.
    """
    values = rows.select("league", explode("further").alias("column_name", "text"))
    extra_cols = (
        get_league_columns(files)
        .filter(~col("column_name").isin(*FEED_COLUMNS))
        .select("league", "column_name")
    )
    column_type = coalesce(common_type(infer_value_type(col("text"))), lit(STRING_TYPE))
    return (
        values.unionByName(extra_cols, True)
        .groupBy("league", "column_name")
        .agg(column_type.alias("column_type"))
    )


def write_typed_tables(
    rows: DataFrame, types: DataFrame, output_dir: str, leagues: Sequence[str]
) -> DataFrame:
    """Write ``<league>_combined.parquet``: feed columns, then extra columns sorted by name and cast to ``types``.

    Returns statistics from the written tables for each non-empty league and extra column: ``filled_rows``
    (non-null count) and ``total`` (numeric sum, counting true as 1). Leagues with the same schema share one Spark job.
    """
    spark = rows.sparkSession
    filesystem = FileSystem(rows.sparkSession, output_dir)
    # Header names may differ only by case.
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", True)
    untyped = rows.select(
        *FEED_COLUMNS.values(), "further", concat("league", lit(SUFFIX)).alias("table")
    )

    with filesystem.staging_folder(output_dir) as staging:
        untyped.write.partitionBy("table").parquet(f"{staging}/untyped")
        staged = case_sensitive_spark.read.schema(untyped.schema).parquet(
            escape_glob(f"{staging}/untyped")
        )

        def write_group(indexed_group: tuple[int, tuple[Layout, list[str]]]) -> None:
            index, (layout, group_leagues) = indexed_group
            tables = _write_layout(
                staged, layout, group_leagues, f"{staging}/typed-{index}", output_dir
            )
            if layout:
                _compute_column_stats(tables, layout).write.parquet(
                    f"{staging}/contents/layout={index}"
                )

        map_concurrently(
            spark,
            write_group,
            enumerate(_group_leagues_by_layout(types, leagues).items()),
        )
        filesystem.make_folder(f"{staging}/contents")
        return save_step(
            spark.read.schema(_COLUMN_STATS_SCHEMA)
            .parquet(escape_glob(f"{staging}/contents"))
            .drop("layout")
        )


def _group_leagues_by_layout(
    types: DataFrame, leagues: Sequence[str]
) -> dict[Layout, list[str]]:
    columns = sort_array(collect_list(struct("column_name", "column_type")))
    layout_by_league = dict(types.groupBy("league").agg(columns).collect())
    leagues_by_layout = {}
    for league in dict.fromkeys(leagues):
        leagues_by_layout.setdefault(
            tuple(map(tuple, layout_by_league.get(league, ()))), []
        ).append(league)
    return leagues_by_layout


def _write_layout(
    untyped: DataFrame,
    layout: Layout,
    leagues: list[str],
    staging: str,
    output_dir: str,
) -> DataFrame:
    """Stage and publish the tables of leagues that share a layout, then read them back."""
    filesystem = FileSystem(untyped.sparkSession, output_dir)
    partition_col = "table"
    while partition_col in dict(layout):
        partition_col += "_"
    typed = untyped.filter(
        col("table").isin([league + SUFFIX for league in leagues])
    ).select(
        *(col(name).alias(header) for header, name in FEED_COLUMNS.items()),
        *(col("further")[name].cast(sql_type).alias(name) for name, sql_type in layout),
        col("table").alias(partition_col),
    )
    typed.write.partitionBy(partition_col).parquet(staging)
    partition_dirs = {
        unquote(name.partition("=")[2]): name
        for name in filesystem.glob(staging, f"{partition_col}=*")
    }
    targets = [f"{output_dir}/{escape_file_name(league)}{SUFFIX}" for league in leagues]
    for league, target in zip(leagues, targets):
        source = f"{staging}/{partition_dirs.get(league + SUFFIX, 'empty')}"
        if league + SUFFIX not in partition_dirs:
            typed.drop(partition_col).limit(0).write.parquet(source)
        filesystem.publish(source, target)
    return untyped.sparkSession.read.schema(typed.drop(partition_col).schema).parquet(
        *map(escape_glob, targets)
    )


def _compute_column_stats(tables: DataFrame, layout: Layout) -> DataFrame:
    table_name = substring_index(substring_index(input_file_name(), "/", -2), "/", 1)
    rows = tables.select(table_name.alias("table"), struct("*").alias("row"))

    def build_stats_struct(name: str, sql_type: str) -> Column:
        value = col("row")[name]
        total = (
            lit(None)
            if sql_type == STRING_TYPE
            else F.sum(value.cast(_SUM_CAST_TYPES[sql_type]))
        )
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("filled_rows"),
            total.cast("double").alias("total"),
        )

    stats = rows.groupBy("table").agg(
        array(*(build_stats_struct(*column) for column in layout)).alias("columns")
    )
    league = unescape_file_name(left("table", length("table") - len(SUFFIX)))
    return stats.select(league.alias("league"), inline("columns"))
