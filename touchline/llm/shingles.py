"""Word shingle sets and exact Jaccard similarity verification."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.llm.arrays import (
    lengths_to_offsets,
    distinct,
    to_list_array,
    segment_ids,
    run_offsets,
    window_hashes,
)
from touchline.llm.words import Words, split_batches_by_bytes
from touchline.llm.workers import map_batches
from touchline.operators.skew import Transform, skew_aware_join

# Target number of shingles per block. Each document adds a fixed overhead to its shingle count.
BLOCK_SHINGLES = 2**16
DOCUMENT_OVERHEAD = 128
# Regions are considered skewed if members are replicated to more than this many tiles on average.
SKEW_TILE_THRESHOLD = 8
_COLUMNS_PER_CHUNK = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: two texts match if their shingle sets have a Jaccard similarity of at least ``min_percent``.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A shingle is ``shingle_words``
    consecutive words, or all words of a shorter text, and is stored as a 64-bit hash.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive and min_percent between 1 and 100"
            )

    def sets_of(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.of(texts, lower=True)
        word_hashes = words.hashes()
        shingle_hashes = window_hashes(word_hashes, self.shingle_words)
        return [
            (
                distinct(shingle_hashes[start : stop - self.shingle_words + 1])
                if stop - start >= self.shingle_words
                else window_hashes(word_hashes[start:stop], stop - start)
                + np.uint64(stop - start)
            )
            for start, stop in pairwise(words.bounds.tolist())
        ]

    def holds(
        self, overlap: Column | np.ndarray, total: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold for two sets that share ``overlap`` shingles and whose sizes sum to ``total``."""
        return 100 * overlap >= self.min_percent * (total - overlap)


def build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``doc_id`` and the full set of ``shingles`` for each row."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingle_sets = similarity.sets_of(batch["text"])
            shingles = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                lengths_to_offsets(list(map(len, shingle_sets))),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return map_batches(
        texts.select("doc_id", "text"),
        shingle_batches,
        "doc_id bigint, shingles array<bigint>",
    )


def verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs (``high``, ``low``) whose full shingle sets meet the similarity threshold."""
    for side in ("high", "low"):
        pairs = skew_aware_join(
            pairs, shingle_sets.toDF(side, f"{side}_set").hint("merge"), [side]
        )
    overlap = size(array_intersect("high_set", "low_set")).cast("bigint")
    total = size("high_set").cast("bigint") + size("low_set")
    return pairs.filter(similarity.holds(overlap, total)).select("high", "low")


def links_across_components(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    step: Transform,
) -> DataFrame:
    """Return edges (``high``, ``low``) connecting all components that have similar documents in the same region.

    ``members`` has ``region``, ``doc_id``, ``n_shingles`` and the current ``component``. The result is
    exact, but candidate pairs are never materialized. A document's overlap with another component is bounded
    by the number of shingles it shares with all other components. This prunes nearly all documents that only
    share a common passage or are too heavily edited. The rest are compared block by block, within their regions
    or within prefix filter groups, whichever is cheaper.
    """
    members = step(_filter_multi_component_regions(members))
    members = step(
        _filter_multi_component_regions(
            members.join(
                _filter_by_min_overlap(members, shingle_sets, similarity), "doc_id"
            )
        )
    )
    min_sizes = members.groupBy("region").agg(F.min("n_shingles").alias("smallest"))
    can_match = similarity.holds(col("n_shared"), col("n_shingles") + col("smallest"))
    members = step(skew_aware_join(members, min_sizes, ["region"]).filter(can_match))

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(
            tile["component"].to_numpy(), tile["shingles"].combine_chunks(), similarity
        )

    tiled_docs = _tiles(
        *_choose_blocking_regions(members, shingle_sets, similarity, step)
    ).join(shingle_sets.hint("merge"), "doc_id")
    return tiled_docs.groupBy("region", "row", "column").applyInArrow(
        find_edges, "high bigint, low bigint"
    )


def _filter_multi_component_regions(members: DataFrame) -> DataFrame:
    return skew_aware_join(
        members, _find_multi_component_keys(members, "region"), ["region"]
    )


def _find_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    is_multi_component = (F.min("component") < F.max("component")).alias("several")
    return df.groupBy(key).agg(is_multi_component).filter("several").select(key)


def _explode_shingles(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    documents = (
        members.select("doc_id", "n_shingles", "component")
        .distinct()
        .join(shingle_sets, "doc_id")
    )
    return documents.select(
        "doc_id", "n_shingles", "component", explode("shingles").alias("shingle")
    )


def _filter_by_min_overlap(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return documents that share enough shingles with other components to match, with the count as ``n_shared``."""
    doc_shingles = _explode_shingles(members, shingle_sets)
    shared_shingles = skew_aware_join(
        doc_shingles, _find_multi_component_keys(doc_shingles, "shingle"), ["shingle"]
    )
    shared_counts = shared_shingles.groupBy("doc_id", "n_shingles").agg(
        count("*").alias("n_shared")
    )
    has_min_overlap = similarity.holds(
        col("n_shared"), col("n_shingles") + col("n_shared")
    )
    return shared_counts.filter(has_min_overlap).drop("n_shingles")


def _choose_blocking_regions(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    step: Transform,
) -> tuple[DataFrame, DataFrame]:
    """Return the members and their block plan, regrouped by rare shingles if regions are skewed and that is cheaper."""

    def sum_work_and_weight(blocks: DataFrame) -> tuple[float, int]:
        return blocks.agg(
            *(zeroifnull(F.sum(name)) for name in ("work", "weight"))
        ).first()

    blocks = step(_plan_blocks(members))
    work, weight = sum_work_and_weight(blocks)
    if work > SKEW_TILE_THRESHOLD * weight:
        prefix_members = step(
            _block_by_rare_shingles(members, shingle_sets, similarity, step)
        )
        prefix_blocks = step(_plan_blocks(prefix_members))
        if sum_work_and_weight(prefix_blocks)[0] < work:
            return prefix_members, prefix_blocks
    return members, blocks


def _block_by_rare_shingles(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    step: Transform,
) -> DataFrame:
    """Apply a prefix filter, using each of a document's rarest shingles as a ``region``.

    Any two similar documents share such a region. With all sets sorted by ascending shingle frequency, their
    entire overlap lies in the suffixes starting at their first common shingle. The smaller set's suffix must also
    be long enough to match a set of its own size. Pages built from one template are therefore grouped only by
    their non-template content. Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """
    doc_shingles = _explode_shingles(members, shingle_sets)
    set_size = col("n_shingles")
    with_frequency = skew_aware_join(
        doc_shingles,
        doc_shingles.groupBy("shingle").count().filter(col("count") > 1),
        ["shingle"],
    )
    suffix_length = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("count"), desc("shingle"))
    )
    ranked = with_frequency.withColumn("left", suffix_length.cast("bigint"))
    suffix_length = col("left")
    probe_prefixes = step(
        ranked.filter(similarity.holds(suffix_length, set_size + suffix_length))
    )
    index_shingles = (
        probe_prefixes.filter(similarity.holds(suffix_length, 2 * set_size))
        .select("shingle")
        .distinct()
    )
    return skew_aware_join(
        probe_prefixes, index_shingles, ["shingle"]
    ).withColumnRenamed("shingle", "region")


def _plan_blocks(members: DataFrame) -> DataFrame:
    """Compute the block counts, ``weight`` and total tile cost (``work``) of each multi-component region.

    The ``largest`` component gets dedicated blocks, which need not be compared with each other. Regions with
    identical members are deduplicated.
    """
    weight = F.sum(col("n_shingles") + DOCUMENT_OVERHEAD).alias("weight")
    component_stats = members.groupBy("region", "component").agg(
        weight, bit_xor(xxhash64("doc_id")).alias("roster")
    )
    major_weight = F.max("weight")
    minor_weight = F.sum("weight") - F.max("weight")
    major_blocks = ceil(major_weight / BLOCK_SHINGLES)
    minor_blocks = ceil(minor_weight / BLOCK_SHINGLES)
    regions = component_stats.groupBy("region").agg(
        max_by("component", struct("weight", "component")).alias("largest"),
        major_blocks.alias("major_blocks"),
        minor_blocks.alias("minor_blocks"),
        (major_weight + minor_weight).alias("weight"),
        (
            (major_weight + minor_weight).cast("double") * minor_blocks
            + minor_weight.cast("double") * (major_blocks - 1)
        ).alias("work"),
        bit_xor("roster").alias("roster"),
    )
    return (
        regions.filter(col("minor_blocks") > 0)
        .groupBy(regions.columns[1:])
        .agg(F.min("region").alias("region"))
    )


def _tiles(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Hash-partition each region into blocks and replicate each document to its block's tiles (block pairs)."""
    members = skew_aware_join(members, blocks, ["region"])
    minor_blocks = col("minor_blocks")
    major_blocks = col("major_blocks")
    in_largest = col("component") == col("largest")
    doc_hash = xxhash64("doc_id")
    block = when(in_largest, minor_blocks + pmod(doc_hash, major_blocks)).otherwise(
        pmod(doc_hash, minor_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_largest, minor_blocks).otherwise(minor_blocks + major_blocks) - 1,
    )
    block_pairs = members.select(
        "region",
        "doc_id",
        "component",
        block.alias("own"),
        explode(paired_blocks).alias("other"),
    )
    tile_cols = least("own", "other").alias("row"), greatest("own", "other").alias(
        "column"
    )
    return block_pairs.filter(col("own") != col("other")).select(
        "region", *tile_cols, "doc_id", "component"
    )


def _find_tile_edges(
    components: np.ndarray, shingle_sets: pa.ListArray, similarity: SimilarityConfig
) -> pa.Table:
    """Return at most one edge per component, to the smallest component id reachable within this tile."""
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    adjacency = similarity.holds(
        _count_common_shingles(shingle_sets.flatten().to_numpy(), sizes),
        sizes[:, None] + sizes,
    )
    component_ids, component_idx = np.unique(components, return_inverse=True)
    src, dst = (component_idx[endpoints] for endpoints in np.nonzero(adjacency))
    labels = np.arange(len(component_ids))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    is_relabeled = component_ids[labels] != component_ids
    return pa.table(
        {
            "high": component_ids[is_relabeled],
            "low": component_ids[labels[is_relabeled]],
        }
    )


def _count_common_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of every pair of different sets by multiplying incidence matrices."""
    order = np.argsort(shingles)
    doc_freq = np.diff(run_offsets(shingles[order]))
    row_idx = segment_ids(sizes)[order][np.repeat(doc_freq > 1, doc_freq)]
    col_idx = segment_ids(doc_freq[doc_freq > 1])
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, stop in pairwise(run_offsets(col_idx // _COLUMNS_PER_CHUNK)):
        incidence = np.zeros(
            (len(sizes), col_idx[stop - 1] - col_idx[start] + 1), np.float32
        )
        incidence[row_idx[start:stop], col_idx[start:stop] - col_idx[start]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
