"""Bucketed match and quote tables that can be joined on league and match id without a shuffle.

Both tables are bucketed and sorted by the join key, with the same number of buckets. Each task reads
one bucket from each table, so the join needs neither a shuffle nor a broadcast.

A bucket cannot be split, so a match with more quotes than the group limit would cause a straggler task.
These skewed matches are rare. They are stored as splittable files in a separate partition
(``crowded=true``), and their match rows are broadcast.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.matches import MATCH_ID
from touchline.operators.skew import broadcast_if_small, split_by_size
from touchline.session import materialize, run_concurrently
from touchline.sources.filesystem import FileSystem, escape_glob

ROWS_PER_BUCKET = 4_000_000
MIN_BUCKETS = 8
# Spark's limit on the number of buckets.
MAX_BUCKETS = 100_000
_TABLES = ("matches", "quotes")
_ORDINARY = "crowded=false"
_CROWDED = "crowded=true"
# An empty bucketed table has no data files, so a separate zero-row Parquet file preserves its schema.
_COLUMNS = "columns"
_BUCKETS_MARKER = "_BUCKETS-"


@dataclass(frozen=True)
class MatchStore:
    """Stored matches and quotes. ``parts`` holds (matches, quotes) pairs; all rows of a match are in the same pair."""

    parts: list[tuple[DataFrame, DataFrame]]

    @classmethod
    def write(
        cls,
        matches: DataFrame,
        quotes: DataFrame,
        store_dir: str,
        n_buckets: int | None = None,
    ) -> MatchStore:
        """Write both tables and publish them with a single rename, replacing any existing ones.

        Join keys must not be null. By default, ``n_buckets`` is derived from the row count.
        """
        spark = matches.sparkSession
        filesystem = FileSystem(matches.sparkSession, store_dir)
        matches, (quotes, skewed_quotes) = run_concurrently(
            spark, lambda: materialize(matches), lambda: split_by_size(quotes, MATCH_ID)
        )
        if n_buckets is None:
            required_buckets = math.ceil(
                max(matches.count(), quotes.count()) / ROWS_PER_BUCKET
            )
            n_buckets = min(max(required_buckets, MIN_BUCKETS), MAX_BUCKETS)
        with filesystem.staging_folder(filesystem.qualified(store_dir)) as staging:
            if skewed_quotes is not None:
                skewed_quotes.write.parquet(f"{staging}/quotes/{_CROWDED}")
                skewed_keys = broadcast_if_small(
                    materialize(skewed_quotes.select(*MATCH_ID).distinct())
                )
                matches.join(skewed_keys, list(MATCH_ID), "semi").write.parquet(
                    f"{staging}/matches/{_CROWDED}"
                )
                matches = matches.join(skewed_keys, list(MATCH_ID), "anti")
            run_concurrently(
                spark,
                lambda: _write_buckets(matches, staging, "matches", n_buckets),
                lambda: _write_buckets(quotes, staging, "quotes", n_buckets),
            )
            filesystem.touch(f"{staging}/{_BUCKETS_MARKER}{n_buckets}")
            filesystem.publish(staging, f"{store_dir}/tables")
        return cls.open(spark, store_dir)

    @staticmethod
    def exists(spark: SparkSession, store_dir: str) -> bool:
        return FileSystem(spark, store_dir).exists(f"{store_dir}/tables")

    @classmethod
    def open(cls, spark: SparkSession, store_dir: str) -> MatchStore:
        """Open a store from any session. Metadata is stored with the data, so no persistent catalog is needed."""
        filesystem = FileSystem(spark, store_dir)
        root = filesystem.qualified(f"{store_dir}/tables")
        markers = filesystem.glob(root, f"{_BUCKETS_MARKER}*")
        if not markers:
            raise FileNotFoundError(f"There is no match store in {store_dir}")
        n_buckets = int(markers[0].removeprefix(_BUCKETS_MARKER))
        matches, quotes = (
            _read_buckets(spark, root, table, n_buckets) for table in _TABLES
        )
        parts = [(matches.hint("merge"), quotes)]
        if filesystem.exists(f"{root}/quotes/{_CROWDED}"):
            matches, quotes = (
                spark.read.parquet(escape_glob(f"{root}/{table}/{_CROWDED}"))
                for table in _TABLES
            )
            parts.append((broadcast_if_small(matches), quotes))
        return cls(parts)

    def per_match(
        self, transform: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to each (matches, quotes) pair and union the results.

        Joins and aggregations in ``transform`` must be keyed by league and match id.
        """
        return reduce(
            DataFrame.unionByName,
            (transform(matches, quotes) for matches, quotes in self.parts),
        )

    def quoted_matches(self, how: str = "inner") -> DataFrame:
        """Join quotes to matches on league and match id."""
        return self.per_match(
            lambda matches, quotes: quotes.join(matches, list(MATCH_ID), how)
        )


def _write_buckets(df: DataFrame, root: str, table: str, n_buckets: int) -> None:
    """Write bucketed Parquet through a temporary catalog table, since bucketing requires ``saveAsTable``.

    Repartitioning and bucketing use the same hash, so each task writes one file.
    """
    temp_table = f"staged_{uuid.uuid4().hex}"
    writer = (
        df.repartition(n_buckets, *MATCH_ID)
        .write.bucketBy(n_buckets, *MATCH_ID)
        .sortBy(*MATCH_ID)
    )
    writer.saveAsTable(temp_table, "parquet", path=f"{root}/{table}/{_ORDINARY}")
    df.sparkSession.sql(f"DROP TABLE {temp_table}")
    df.limit(0).write.parquet(f"{root}/{_COLUMNS}/{table}")


def _read_buckets(
    spark: SparkSession, root: str, table: str, n_buckets: int
) -> DataFrame:
    """Read bucketed Parquet through a temporary catalog table.

    The scan retains the bucket spec after the table is dropped. The table is external, so its files are not deleted.
    """
    temp_table = f"opened_{uuid.uuid4().hex}"
    bucket_cols = ", ".join(MATCH_ID)
    location = f"{root}/{table}/{_ORDINARY}".replace("\\", "\\\\").replace("'", "\\'")
    schema_ddl = spark.read.parquet(
        escape_glob(f"{root}/{_COLUMNS}/{table}")
    ).schema.toDDL()
    spark.sql(
        f"CREATE TABLE {temp_table} ({schema_ddl}) USING parquet "
        f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
    )
    df = spark.table(temp_table)
    spark.sql(f"DROP TABLE {temp_table}")
    return df
