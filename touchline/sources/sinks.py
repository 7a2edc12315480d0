"""Writers for result tables.

Each writer replaces its previous output, so reruns never duplicate rows. New output is published only once
complete, and the previous version is retained, so a rerun that fails or targets the wrong folder loses no data.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from touchline.session import default_settings
from touchline.sources.filesystem import FileSystem, replacing

# Standard CSV. Spark's defaults would escape quotes with a backslash, trim spaces and drop NULs.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Feed text is highly repetitive, so it compresses well even at the fastest level.
FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Maximum open output files per task. Parquet writers buffer far more data than text writers.
OPEN_TEXT_FILES, OPEN_PARQUET_FILES = 700, 48


def use_concurrent_writers(
    spark: SparkSession, max_open_files: int = OPEN_TEXT_FILES
) -> AbstractContextManager[None]:
    """Return a context in which partitioned writes keep one file open per partition to avoid sorting and spilling.

    A task that exceeds ``max_open_files`` partitions falls back to sorting its remaining rows.
    """
    return default_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(max_open_files)}
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back, so downstream steps do not recompute it."""
    with replacing(rows.sparkSession, path) as target:
        rows.write.parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_by_league(rows: DataFrame, path: str, clustered: bool = False) -> DataFrame:
    """Write a Parquet table partitioned by league and read it back.

    Set ``clustered`` to skip the shuffle when each task already holds only a few leagues.
    """
    with replacing(rows.sparkSession, path) as target:
        if clustered:
            with use_concurrent_writers(rows.sparkSession, OPEN_PARQUET_FILES):
                rows.write.partitionBy("league").parquet(target)
        else:
            _write_partitioned_by_league(rows, target)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return restore_league(stored).select(*rows.columns)


def write_batch_by_league(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch to a table partitioned by league and batch, overwriting any previous attempt."""
    filesystem = FileSystem(rows.sparkSession, path)
    with filesystem.staging_folder(path) as staging:
        _write_partitioned_by_league(rows, staging)
        for partition_dir in filesystem.glob(staging, "league=*"):
            filesystem.publish(
                f"{staging}/{partition_dir}", f"{path}/{partition_dir}/batch={batch_id}"
            )


def _write_partitioned_by_league(rows: DataFrame, path: str) -> None:
    """Rebalance and write by league, so small leagues get one file each and large ones are split across tasks."""
    rows.hint("rebalance", "league").write.partitionBy("league").parquet(path)


def restore_league(rows: DataFrame) -> DataFrame:
    """Restore empty league codes, since Spark reads empty partition values back as null."""
    return rows.withColumn("league", coalesce("league", lit("")))


def write_report(rows: DataFrame, path: str) -> None:
    """Write CSV with a header and spreadsheet-compatible quoting."""
    with replacing(rows.sparkSession, path) as target:
        rows.write.csv(target, **CSV_DIALECT)


def quarantine(rows: DataFrame, output_dir: str, name: str) -> None:
    """Write rejected rows to ``<output_dir>/quarantine/<name>`` for inspection."""
    with replacing(rows.sparkSession, f"{output_dir}/quarantine/{name}") as target:
        rows.write.parquet(target)
