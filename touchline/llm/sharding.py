"""Deterministic shuffling of rows into evenly sized shards.

Rows are numbered in id order. A keyed Feistel permutation maps each row number to a position, and
positions are assigned to shards round-robin. The row count and the seed are enough to map a row
to its shard and slot, or a slot back to its row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from touchline.llm.arrays import GOLDEN_RATIO, lengths_to_offsets, mix64
from touchline.llm.corpus import ROW_KEY, select_keyed_texts
from touchline.session import save_step

FEISTEL_ROUNDS = 6
# Number of low bits that ``monotonically_increasing_id`` uses for a row's offset within its partition.
_PARTITION_OFFSET_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)``.

    The cipher's domain is rounded up to the next power of four. Out-of-range values are re-encrypted
    until they are below ``size`` (cycle walking), which takes fewer than four iterations on average.
    """

    size: int
    seed: int = 0

    def apply(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._keys())

    def invert(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return mix64(
            np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) * GOLDEN_RATIO
            + np.uint64(self.seed % 2**64)
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Values must lie in range({self.size})")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        half_mask = np.uint64(2**half_bits - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & half_mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & half_mask)
            # Swap the halves back so that reversing the round keys decrypts.
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Select ``columns`` from ``docs`` and add ``row_number``, ``shard`` and ``slot``, replacing any with those names.

    Only ``columns`` are shuffled, and they do not affect the assignment. Assigning shards without the texts is
    therefore cheap, and also valid for the full rows. A long text is loaded in full in the JVM and never
    reaches Python.

    Shard sizes differ by at most one row, and slots are consecutive from 0. The result does not depend
    on the order or partitioning of the input. Every row gets its own slot, regardless of its text. Null
    ids are numbered first, duplicate ids are ordered by text hash, and remaining ties are broken
    arbitrarily. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    sorted_rows, n_rows, to_row_numbers = _assign_row_numbers(
        select_keyed_texts(docs, struct(*columns).alias("row")).drop("text")
    )
    permutation = FeistelPermutation(n_rows, seed)

    @arrow_udf("row_number bigint, shard int, slot bigint")
    def assign_slots(monotonic_ids: pa.Array) -> pa.Array:
        row_numbers = to_row_numbers(monotonic_ids.to_numpy())
        slots, shards = np.divmod(permutation.apply(row_numbers), n_shards)
        return pa.StructArray.from_arrays(
            [row_numbers, shards.astype(np.int32), slots],
            ["row_number", "shard", "slot"],
        )

    field_names = sorted_rows.schema["row"].dataType.names
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in field_names
        if name.lower() not in assign_slots.returnType.names
    )
    return sorted_rows.withColumn("seat", assign_slots("place")).select(
        *passthrough_cols, "seat.*"
    )


def _assign_row_numbers(
    keyed_rows: DataFrame,
) -> tuple[DataFrame, int, Callable[[np.ndarray], np.ndarray]]:
    """Return the sorted rows with a monotonic id (``place``), the row count, and a function from ids to row numbers.

    The sorted rows are materialized, so that a task retry cannot number them differently. Ties are broken
    by input partition id, so heavily duplicated rows are spread over many range partitions.
    """
    partitioned = keyed_rows.withColumn(
        "origin", spark_partition_id()
    ).repartitionByRange(*ROW_KEY, "origin")
    monotonic_id = monotonically_increasing_id().alias("place")
    sorted_rows = save_step(
        partitioned.sortWithinPartitions(*ROW_KEY).select("row", monotonic_id)
    )
    partition_sizes = dict(
        sorted_rows.groupBy(shiftright("place", _PARTITION_OFFSET_BITS))
        .count()
        .collect()
    )
    offsets = lengths_to_offsets(
        np.array(
            [
                partition_sizes.get(partition, 0)
                for partition in range(max(partition_sizes, default=0) + 1)
            ]
        )
    )
    return (
        sorted_rows,
        int(offsets[-1]),
        lambda ids: offsets[ids >> _PARTITION_OFFSET_BITS]
        + ids % 2**_PARTITION_OFFSET_BITS,
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new Parquet table partitioned as ``<folder>/shard=<n>/``. Files read in name order are sorted by slot."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(folder)
