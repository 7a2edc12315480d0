"""Helpers for reading corpus tables and joining per-document results back to their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    replace,
    split,
    struct,
    xxhash64,
)

from touchline.operators.skew import broadcast_if_small
from touchline.session import save_step
from touchline.sources.filesystem import escape_glob

# Composite key that distinguishes rows even when ids are null or duplicated.
ROW_KEY = ("doc_id", "text_key")
ASCII_WHITESPACE = " \t\n\v\f\r"


def read_corpus_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read ``<tables_dir>/<table>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(escape_glob(f"{tables_dir}/{table}.parquet"))


def held_out(n_folds: int, fold: int = 0) -> Column:
    """Return whether a document is in ``fold`` of ``n_folds``, based on its id's CRC32. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def replace_all(text: Column, characters: str, replacement: str) -> Column:
    """Replace each of ``characters``. Literal replacement scans bytes and is several times faster than a regex."""
    for character in characters:
        text = replace(text, lit(character), lit(replacement))
    return text


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return array_remove(split(replace_all(text, ASCII_WHITESPACE[1:], " "), " "), "")


def _row_key() -> list[Column]:
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only the row key, the text (null becomes empty) and ``extra_columns``, to avoid name collisions."""
    return docs.select(
        *_row_key(), coalesce("text", lit("")).alias("text"), *extra_columns
    )


def join_by_row_key(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on the row key with null-safe equality. ``right`` must have one row per key."""
    right = right.withColumnsRenamed({name: f"their_{name}" for name in ROW_KEY})
    join_condition = [col(name).eqNullSafe(col(f"their_{name}")) for name in ROW_KEY]
    return left.join(right, join_condition, how).drop(
        *(f"their_{name}" for name in ROW_KEY)
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select the row key and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*_row_key(), struct("*").alias("row"))


def anti_join_by_row_key(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose row key is not in ``excluded``."""
    keys = broadcast_if_small(save_step(excluded.select(*ROW_KEY).distinct()))
    return join_by_row_key(pack_rows(docs), keys, "anti").select("row.*")
