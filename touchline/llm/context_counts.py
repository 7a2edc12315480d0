"""Exact next-byte counts per context, stored in a sharded table that scales with the corpus.

A pair is a context of up to seven bytes plus the next byte, encoded as one big-endian integer.
Each predictor has its own shards, hash-partitioned by context, so contexts never share counts.
Each bundle (a unit of work) sends each shard one page (a row of packed distinct pairs) and receives
their log-odds. The counts are never broadcast. Shards with frequent contexts receive pages from every
bundle, so each shard is salted by page size into enough splits (the ``lot`` column) to keep tasks small.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from touchline.llm.arrays import (
    to_binary_array,
    to_values_and_offsets,
    run_offsets,
    mix64,
)
from touchline.operators.skew import Transform, broadcast_if_small, skew_aware_join

# Log-odds are quantized to integer multiples of 1 / LOG_ODDS_SCALE.
LOG_ODDS_SCALE = 12
COUNT_PRIOR = 0.3
# Target number of pairs per shard split. Each page adds a fixed overhead, also measured in pairs.
LOT_PAIRS = 2**21
_PAGE_OVERHEAD = 8
_COUNTS_SCHEMA = "shard bigint, pairs binary, counts binary"
PAGES_SCHEMA = f"bundle bigint, n_pairs bigint, {_COUNTS_SCHEMA}"


@dataclass(frozen=True)
class DistinctPairs:
    """A bundle's distinct pairs, sorted by shard and value. ``cells`` has one row of pair indices per predictor."""

    pairs: np.ndarray
    shards: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(
        cls, pairs_by_predictor: Iterable[np.ndarray], n_shards: int
    ) -> DistinctPairs:
        """Deduplicate and shard the pairs. Predictor ``p`` uses ``n_shards`` shards starting at ``p * n_shards``."""
        pairs, shards, pair_indices = [], [], []
        for predictor, values in enumerate(pairs_by_predictor):
            unique_pairs, codes = factorize_sorted(values)
            shard = (mix64(unique_pairs >> 8) >> 32) * np.uint64(n_shards) >> 32
            order = np.argsort(
                shard.astype(np.min_scalar_type(n_shards)), kind="stable"
            )
            positions = np.empty(len(order), np.int64)
            positions[order] = np.arange(len(order)) + sum(map(len, pairs))
            pair_indices.append(positions.take(codes))
            pairs.append(unique_pairs.take(order))
            shards.append(shard.take(order).view(np.int64) + predictor * n_shards)
        return cls(
            np.concatenate(pairs), np.concatenate(shards), np.stack(pair_indices)
        )

    def pages(self, bundle: int, uses: np.ndarray) -> pa.Table:
        """Build one page of pair counts per shard, weighting each column of ``cells`` by ``uses``."""
        counts = np.zeros(len(self.pairs), np.int64)
        offsets = run_offsets(self.shards)
        for pair_indices in self.cells:
            np.add.at(counts, pair_indices, uses)
        shards = self.shards[offsets[:-1]]
        payload = {"pairs": self.pairs, "counts": counts}
        metadata = {
            "bundle": np.full(len(shards), bundle),
            "n_pairs": np.diff(offsets),
            "shard": shards,
        }
        return pa.table(
            metadata
            | {
                name: to_binary_array(values, offsets)
                for name, values in payload.items()
            }
        )

    def log_odds(self, responses: pa.Table) -> np.ndarray:
        """Return the packed log-odds from the shards' lookup ``responses``, in the shape of ``cells``."""
        return unpack_page_values(responses.sort_by("shard"), "log_odds", "i8").take(
            self.cells
        )


@dataclass(frozen=True)
class ShardSplits:
    """Materialized pages, each assigned to a split (``lot``) of its shard. ``sizes`` has ``n_lots`` per shard."""

    pages: DataFrame
    sizes: DataFrame
    n_tasks: int

    @classmethod
    def of(cls, pages: DataFrame, step: Transform) -> ShardSplits:
        pages = step(pages)
        weight = F.sum(col("n_pairs") + _PAGE_OVERHEAD) / LOT_PAIRS
        sizes = step(
            pages.groupBy("shard").agg(
                weight.alias("weight"), ceil(weight).alias("n_lots")
            )
        )
        n_tasks = sizes.agg(ceil(F.sum("weight"))).first()[0] or 1
        sizes = broadcast_if_small(sizes.drop("weight"))
        salt = pmod(xxhash64("bundle"), "n_lots")
        return cls(
            skew_aware_join(pages, sizes, ["shard"]).withColumn("lot", salt),
            sizes,
            n_tasks,
        )

    def summed(self) -> DataFrame:
        """Aggregate pair counts in two stages: first per split, then per shard."""

        def sum_counts(pages: pa.Table) -> pa.Table:
            pairs, counts, _ = _merge_counts(pages)
            packed = {
                name: [values[counts > 0].tobytes()]
                for name, values in (("pairs", pairs), ("counts", counts))
            }
            return pa.table({"shard": pages["shard"][:1]} | packed)

        sums = self.pages.select("shard", "lot", "pairs", "counts")
        for keys in (["shard", "lot"], ["shard"]):
            sums = (
                sums.repartition(self.n_tasks, *keys)
                .groupBy(*keys)
                .applyInArrow(sum_counts, _COUNTS_SCHEMA)
            )
        return sums


@dataclass(frozen=True)
class ContextCounts:
    """Pair counts in ``n_shards`` shards per predictor. ``table`` has at most one row per shard."""

    table: DataFrame
    n_shards: int

    def answer(self, splits: ShardSplits, left_out: int = 0) -> DataFrame:
        """Look up ``log_odds`` for each page's pairs, excluding ``left_out`` occurrences of the pair itself."""
        split_ids = explode(sequence(lit(0), col("n_lots") - 1))
        counts, keys = self.table.join(splits.sizes, "shard").withColumn(
            "lot", split_ids
        ), ("shard", "lot")
        queries = splits.pages.select(*keys, "bundle", "pairs")
        counts, queries = (
            df.repartition(splits.n_tasks, *keys).groupBy(*keys)
            for df in (counts, queries)
        )
        return counts.cogroup(queries).applyInArrow(
            lambda counts, queries: _lookup_log_odds(counts, queries, left_out),
            "bundle bigint, shard bigint, log_odds binary",
        )

    def answer_locally(self, pages: pa.Table) -> pa.Table:
        """Run the ``answer`` lookup on the driver for one bundle's pages, collecting one shard at a time."""
        shards = (
            self.table.filter(col("shard") == shard).toArrow()
            for shard in pages["shard"].to_pylist()
        )
        return pa.concat_tables(
            _lookup_log_odds(counts, pages.slice(i, 1), 0)
            for i, counts in enumerate(shards)
        )


def _lookup_log_odds(
    count_pages: pa.Table, queries: pa.Table, left_out: int
) -> pa.Table:
    """Compute log-odds for the eight bits of each pair's next byte, packed into 64 bits. Unseen contexts give 0."""
    responses = queries.select(["bundle", "shard"])
    if not len(queries):
        return responses.append_column("log_odds", pa.array([], pa.binary()))
    pairs, counts, query_indices = _merge_counts(count_pages, queries)
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order]
    log_odds = np.empty((len(pairs), 8), np.int8)
    bit_counts = counts
    for bit in reversed(range(8)):
        offsets = run_offsets(pairs >> 8 - bit)
        prefix_counts = np.repeat(
            np.add.reduceat(counts, offsets[:-1]), np.diff(offsets)
        )
        odds = (np.maximum(bit_counts - left_out, 0) + COUNT_PRIOR) / (
            prefix_counts - bit_counts + COUNT_PRIOR
        )
        log_odds[order, bit], bit_counts = (
            np.rint(LOG_ODDS_SCALE * np.log(odds)).clip(-127, 127),
            prefix_counts,
        )
    _, offsets = to_values_and_offsets(queries["pairs"].combine_chunks(), "u8")
    return responses.append_column(
        "log_odds",
        to_binary_array(log_odds.view(np.int64).ravel()[query_indices], offsets),
    )


def _merge_counts(
    count_pages: pa.Table, *queries: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs, their summed counts, and the indices of the queried pairs."""
    pairs, codes = numbered(
        np.concatenate(
            [
                unpack_page_values(pages, "pairs", "u8")
                for pages in (count_pages, *queries)
            ]
        )
    )
    partial_counts = unpack_page_values(count_pages, "counts", "i8")
    counts = np.zeros(len(pairs), np.int64)
    np.add.at(counts, codes[: len(partial_counts)], partial_counts)
    return pairs, counts, codes[len(partial_counts) :]


def unpack_page_values(pages: pa.Table, column: str, dtype: str) -> np.ndarray:
    """Unpack a binary column into one flat array, in page order."""
    return (
        to_values_and_offsets(pages[column].combine_chunks(), dtype)[0]
        if len(pages)
        else np.empty(0, dtype)
    )


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``: return the distinct values in order of appearance and each value's index."""
    encoded = pa.array(values.ravel()).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().reshape(
        values.shape
    )


def factorize_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode like ``numbered``, but in ascending order. Sorting is faster than hashing at high cardinality."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 64:
        order = np.argsort(values)
        sorted_values = values.take(order)
    else:
        # Pack each index into the low bits and sort it with its value, which is faster than ``argsort``.
        packed = values << index_bits | np.arange(len(values), dtype=np.uint64)
        packed.sort()
        order = (packed & 2**index_bits - 1).view(np.int64)
        sorted_values = packed >> index_bits
    offsets = run_offsets(sorted_values)
    codes = np.empty(len(values), np.int32)
    codes[order] = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    return sorted_values.take(offsets[:-1]), codes


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts. Sorts ``values`` in place."""
    values.sort()
    offsets = run_offsets(values)
    return values.take(offsets[:-1]), np.diff(offsets)
