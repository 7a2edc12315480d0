"""Upserts on plain Parquet, for jobs that load tables incrementally."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from touchline.operators.skew import skew_aware_join
from touchline.session import create_literal_dataframe
from touchline.sources.filesystem import FileSystem, replacing

LOADS_PER_FOLD = 8
_COMMIT_MARKER = "_COMMITTED"
_TOMBSTONE_COLUMN = "is_removed"


class _Load(NamedTuple):
    """A directory of changes. It includes and supersedes all earlier loads at a lower compaction level."""

    number: int
    level: int

    @property
    def folder(self) -> str:
        return f"{self.number:012d}-{self.level}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each load replaces all rows for the keys it contains.

    Each load is a numbered directory that becomes visible once its commit marker exists. Readers never
    see partial writes, write cost scales with the change rather than the table, and committed files
    are immutable. ``base`` is an existing table that loads are merged with at read time, without
    copying it. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType | str
    base: DataFrame | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table, reading its keys and schema from the latest committed load."""
        active_loads = _list_active_loads(spark, path)
        if not active_loads:
            raise FileNotFoundError(f"{path} holds no committed load")
        load_schema = spark.read.parquet(f"{path}/{active_loads[-1].folder}").schema
        data_schema = StructType(
            [field for field in load_schema if field.name != _TOMBSTONE_COLUMN]
        )
        return cls(
            spark, path, load_schema[_TOMBSTONE_COLUMN].metadata["keys"], data_schema
        )

    def exists(self) -> bool:
        return bool(_list_active_loads(self.spark, self.path))

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding load number ``before``."""
        layers = [
            self._read_load(load)
            for load in _list_active_loads(self.spark, self.path, before)
        ]
        if self.base is not None:
            layers.insert(0, self.base.withColumn(_TOMBSTONE_COLUMN, lit(False)))
        if not layers:
            return self._empty
        return (
            self._overlay(layers)
            .filter(~col(_TOMBSTONE_COLUMN))
            .select(*self._empty.columns)
        )

    def rows_of(
        self,
        lookup_df: DataFrame,
        by: Sequence[str] | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Return the stored rows that match ``lookup_df`` on the columns ``by`` (default: the table keys).

        IDs increase over time, so pushing down the ID range of ``lookup_df`` lets Parquet skip most of the history.
        """
        keys_df = lookup_df.select(*(by or self.keys))
        stored_df = self.read(before)
        for id_column in _get_id_columns(keys_df):
            min_id, max_id = keys_df.agg(F.min(id_column), F.max(id_column)).first()
            stored_df = stored_df.filter(col(id_column).between(min_id, max_id))
        return skew_aware_join(stored_df, keys_df.distinct(), keys_df.columns, "semi")

    def upsert(
        self,
        updates_df: DataFrame,
        covered: DataFrame | None = None,
        load: int | None = None,
    ) -> None:
        """Insert or replace the rows for every key in ``updates_df``; keys found only in ``covered`` are deleted.

        Streaming jobs pass their batch ID as ``load``. Already committed load numbers are skipped,
        which makes batch replays idempotent.
        """
        active_loads = _list_active_loads(self.spark, self.path)
        latest_number = active_loads[-1].number if active_loads else -1
        if load is not None and load <= latest_number:
            return
        changes_df = updates_df.select(
            *self._empty.columns, lit(False).alias(_TOMBSTONE_COLUMN)
        )
        if covered is not None:
            tombstones_df = covered.select(
                *self.keys, lit(True).alias(_TOMBSTONE_COLUMN)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(
            changes_df, latest_number + 1 if load is None else load, active_loads
        )

    def _commit(
        self, changes_df: DataFrame, load_number: int, active_loads: Sequence[_Load]
    ) -> None:
        """Write and commit a load, compacting full levels into it to limit the directories scanned on read."""
        level = 0
        while sum(load.level == level for load in active_loads) >= LOADS_PER_FOLD - 1:
            level += 1
        if level > 0:
            changes_df = self._overlay(
                [
                    *(
                        self._read_load(load)
                        for load in active_loads
                        if load.level < level
                    ),
                    changes_df,
                ]
            )
            changes_df = changes_df.sortWithinPartitions(
                *_get_id_columns(changes_df.select(*self.keys)), *self.keys
            )
        load_dir = f"{self.path}/{_Load(load_number, level).folder}"
        with replacing(self.spark, load_dir) as write_path:
            changes_df.withMetadata(
                _TOMBSTONE_COLUMN, {"keys": list(self.keys)}
            ).write.parquet(write_path)
        FileSystem(self.spark, self.path).touch(f"{load_dir}/{_COMMIT_MARKER}")

    @cached_property
    def _empty(self) -> DataFrame:
        return create_literal_dataframe(self.spark, [], self.schema)

    def _read_load(self, load: _Load) -> DataFrame:
        load_schema = StructType(list(self._empty.schema)).add(
            _TOMBSTONE_COLUMN, "boolean"
        )
        return self.spark.read.schema(load_schema).parquet(f"{self.path}/{load.folder}")

    def _overlay(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Keep each key's rows from the latest layer containing it. The first, largest layer is only anti-joined."""
        oldest_df, *newer_layers = layers
        if not newer_layers:
            return oldest_df
        changes_df = reduce(
            DataFrame.unionByName,
            (df.withColumn("_layer", lit(i)) for i, df in enumerate(newer_layers)),
        )
        latest_layer_df = changes_df.groupBy(*self.keys).agg(
            F.max("_layer").alias("_layer")
        )
        if len(newer_layers) > 1:
            changes_df = skew_aware_join(
                changes_df, latest_layer_df, [*self.keys, "_layer"], "semi"
            )
        return skew_aware_join(
            oldest_df, latest_layer_df, self.keys, "anti"
        ).unionByName(changes_df.drop("_layer"))


def _list_active_loads(
    spark: SparkSession, path: str, before: int | None = None
) -> list[_Load]:
    """List the committed loads that have not been superseded by compaction, oldest first."""
    active_loads: list[_Load] = []
    for marker_path in FileSystem(spark, path).glob(path, f"*/{_COMMIT_MARKER}"):
        load = _Load(*map(int, marker_path.split("/")[0].split("-")))
        if before is None or load.number < before:
            active_loads = [
                prior_load
                for prior_load in active_loads
                if prior_load.level >= load.level
            ] + [load]
    return active_loads


def _get_id_columns(df: DataFrame) -> list[str]:
    return [name for name, sql_type in df.dtypes if sql_type == "bigint"]
