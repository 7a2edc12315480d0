"""Input table schemas, and the batch and streaming readers that enforce them.

Each table is stored in the tables folder as ``<name>.parquet``, either a single file or a folder of files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamReader

from touchline.sources.filesystem import FileSystem, escape_glob

BATCH_LIMIT_SETTING = "spark.touchline.maxBatchBytes"
DEFAULT_BATCH_LIMIT = 256 * 2**30

SCHEMAS = {
    "incidents": {
        "league": "string",
        "match_id": "bigint",
        "home_team": "string",
        "away_team": "string",
        "event_time": "string",
        "incident": "string",
        "incident_number": "int",
        "match_minute": "int",
    },
    "match_files": {
        "file_path": "string",
        "delivered_at": "timestamp_ntz",
        "file_text": "string",
    },
    "odds_quotes": {
        "quote_id": "bigint",
        "league": "string",
        "match_id": "bigint",
        "bookmaker": "string",
        "outcome": "string",
        "book_odds": "double",
        "quoted_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "fixtures": {
        "league": "string",
        "match_id": "bigint",
        "home_team": "string",
        "away_team": "string",
        "scheduled_at": "timestamp_ntz",
    },
    "forecasts": {
        "forecast_id": "bigint",
        "model_name": "string",
        "league": "string",
        "match_id": "bigint",
        "p_home": "double",
        "p_draw": "double",
        "p_away": "double",
        "issued_at": "timestamp_ntz",
    },
    "model_weights": {"model_name": "string", "weight": "double"},
    "imported_ratings": {"league": "string", "team": "string", "rating": "double"},
    "bet_updates": {
        "update_id": "bigint",
        "bet_id": "bigint",
        "league": "string",
        "match_id": "bigint",
        "bookmaker": "string",
        "outcome": "string",
        "stake": "decimal(12,2)",
        "taken_odds": "decimal(8,2)",
        "bet_status": "string",
        "updated_at": "timestamp_ntz",
    },
}


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def validate_schema(df: DataFrame, table: str) -> None:
    """Raise ``SchemaError`` unless ``df`` has every column of ``table`` with its declared type.

    ``timestamp`` is accepted in place of ``timestamp_ntz``.
    """
    actual_types = {
        name: "timestamp_ntz" if sql_type == "timestamp" else sql_type
        for name, sql_type in df.dtypes
    }
    errors = [
        f"{name} should be {sql_type} but is {actual_types.get(name, 'missing')}"
        for name, sql_type in SCHEMAS[table].items()
        if actual_types.get(name) != sql_type
    ]
    if errors:
        raise SchemaError(f"Table {table}: " + "; ".join(errors))


def read_table(
    spark: SparkSession,
    tables_dir: str,
    table: str,
    leagues: Sequence[str] | None = None,
) -> DataFrame:
    """Read an input table, validate its schema and optionally filter it to ``leagues``."""
    path = escape_glob(f"{tables_dir}/{table}.parquet")
    df = spark.read.parquet(path)
    validate_schema(df, table)
    if any(sql_type == "timestamp" for _, sql_type in df.dtypes):
        df = spark.read.schema(to_ddl(SCHEMAS[table])).parquet(path)
    df = df.select(*SCHEMAS[table])
    return df if leagues is None else df.filter(col("league").isin(list(leagues)))


def list_table_files(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified`` time (microseconds) of a table's files without reading them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(escape_glob(f"{tables_dir}/{table}.parquet"))
    return files.select(
        "path", "length", unix_micros("modificationTime").alias("modified")
    )


def read_modified_since(
    spark: SparkSession, tables_dir: str, table: str, since_micros: int
) -> DataFrame:
    """Read the files modified at or after ``since_micros``, a ``modified`` value from ``list_table_files``.

    Older files are pruned without being opened.
    """
    df = spark.read.parquet(escape_glob(f"{tables_dir}/{table}.parquet"))
    return df.filter(
        col("_metadata.file_modification_time") >= timestamp_micros(lit(since_micros))
    )


def get_batch_limit(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch, in bytes."""
    return int(spark.conf.get(BATCH_LIMIT_SETTING, str(DEFAULT_BATCH_LIMIT)))


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader with the ``maxFileAge`` cutoff effectively disabled."""
    return spark.readStream.option("maxFileAge", "36500d")


def stream_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read an input table as a stream that processes each file exactly once."""
    path = f"{tables_dir}/{table}.parquet"
    filesystem = FileSystem(spark, path)
    if not filesystem.exists(path):
        raise FileNotFoundError(f"There is no table {path}")
    is_folder = filesystem.is_folder(path)
    if not is_folder or filesystem.holds_file(path, ".parquet"):
        validate_schema(spark.read.parquet(escape_glob(path)), table)
    # The file source requires a folder or a glob pattern, so match a single file with a glob.
    source_name = f"{table}.parquet" if is_folder else f"{{{table}.parquet}}"
    reader = (
        file_stream_reader(spark)
        .option("maxBytesPerTrigger", get_batch_limit(spark))
        .schema(to_ddl(SCHEMAS[table]))
    )
    return reader.parquet(f"{escape_glob(str(tables_dir))}/{source_name}").select(
        *SCHEMAS[table]
    )
