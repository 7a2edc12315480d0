"""Near-duplicate document detection with a MinHash LSH forest.

1. Documents with identical shingle sets are linked up front, and only the smallest id is processed further.
2. Each tree sorts the documents by a different rotation of their MinHash signature. Documents that
   share the first few values form a region (an LSH bucket) of that tree.
3. Within a region, depth is adaptive: a tree is descended until its leaves are small. Each document
   forms candidate pairs with its nearest neighbours by longest common prefix. In a large region it is
   also paired with the most central member. Candidate pairs are verified against the full shingle sets.
4. Regions that still contain multiple connected components are resolved exactly, so step 3 loses no edges.

An edge is therefore missed only if its documents share no region in any tree. Based on Bawa, Condie and
Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    struct,
)

from touchline.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    to_list_array,
    mix64,
    reduce_windows,
)
from touchline.llm.corpus import ROW_KEY, select_keyed_texts, pack_rows
from touchline.llm.shingles import (
    SimilarityConfig,
    verify_candidate_pairs,
    links_across_components,
    build_shingle_sets,
)
from touchline.llm.words import split_batches_by_bytes
from touchline.llm.workers import map_batches
from touchline.operators.components import connected_components
from touchline.operators.skew import Transform, broadcast_if_small, skew_aware_join
from touchline.session import save_step, scratch_steps

# Number of additional signature values a tree branches on below the region level, using one byte of each.
PATH_DEPTH = 8
# Small enough for a batch's shingles to stay in the CPU cache while they are hashed.
_SIGNATURE_BATCH_BYTES = 2**19
_SIGNATURE_SCHEMA = "doc_id bigint, text_key bigint, n_shingles bigint, digest binary, regions array<bigint>, paths array<bigint>"
_NEIGHBOUR_SCHEMA = "high bigint, low bigint, depth bigint"


@dataclass(frozen=True)
class LSHForestConfig:
    """Configuration for a forest of ``n_trees`` trees with at most ``leaf_size`` documents per leaf.

    The region depth is the largest at which a pair exactly at the similarity threshold shares no region
    with probability at most ``max_miss_rate``. More similar pairs have a much lower false negative rate.
    """

    n_trees: int = 32
    leaf_size: int = 6
    max_miss_rate: float = 1e-5

    def region_depth(self, similarity: SimilarityConfig) -> int:
        threshold = similarity.min_percent / 100
        depths = [
            depth
            for depth in range(1, 9)
            if (1 - threshold**depth) ** self.n_trees <= self.max_miss_rate
        ]
        if not depths:
            raise ValueError(
                f"{self.n_trees} trees are too few for a similarity of {similarity.min_percent}%"
            )
        return depths[-1]


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return each document's row key, ``n_rows``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Texts that are null or have no words match nothing. Rows that share an id count as one document of
    ``n_rows`` rows, using the text with the smallest hash. Rows with a null id are kept, with no edges
    and no component. A long text is loaded in full by one Python worker. Other columns are ignored, and
    empty input produces empty output.
    """
    texts = select_keyed_texts(docs)
    signature_fn = partial(
        _compute_signatures, similarity, forest.n_trees, forest.region_depth(similarity)
    )
    signatures = map_batches(
        texts.filter(col("doc_id").isNotNull()), signature_fn, _SIGNATURE_SCHEMA
    )
    null_id_signatures = map_batches(
        texts.filter(col("doc_id").isNull()), signature_fn, _SIGNATURE_SCHEMA
    )
    first_row = F.min(struct(*signatures.columns[1:])).alias("first")
    with scratch_steps(docs.sparkSession) as step:
        deduplicated = signatures.groupBy("doc_id").agg(
            count("*").alias("n_rows"), first_row
        )
        documents = step(deduplicated.select("doc_id", "n_rows", "first.*"))
        edges = _find_duplicate_edges(
            documents.filter(col("n_shingles") > 0), texts, similarity, forest, step
        )
        output_cols = (*ROW_KEY, "n_rows", "n_shingles")
        grouped = _with_component(
            documents.select(*output_cols), edges
        ).withColumnRenamed("component", "component_id")
        all_docs = grouped.unionByName(
            null_id_signatures.withColumn("n_rows", lit(1)).select(*output_cols), True
        )
        return save_step(
            all_docs.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return one row, with all its columns, for each document that ``group_near_duplicates`` keeps."""
    groups = group_near_duplicates(docs, similarity, forest)
    rows = pack_rows(docs)
    has_duplicate_id = col("n_rows") > 1
    deduplicated = rows.join(
        broadcast_if_small(
            groups.filter(has_duplicate_id | ~col("kept")).select("doc_id")
        ),
        "doc_id",
        "anti",
    )
    keys_to_deduplicate = groups.filter(has_duplicate_id & col("kept")).select(*ROW_KEY)
    if not keys_to_deduplicate.isEmpty():
        duplicate_rows = rows.join(
            broadcast_if_small(keys_to_deduplicate), list(ROW_KEY), "semi"
        )
        deduplicated = deduplicated.unionByName(
            duplicate_rows.dropDuplicates(["doc_id"])
        )
    return deduplicated.select("row.*")


def _find_duplicate_edges(
    documents: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    forest: LSHForestConfig,
    step: Transform,
) -> DataFrame:
    """Return enough verified (``high``, ``low``) edges to span every connected component."""
    min_ids = documents.groupBy("digest").agg(F.min("doc_id").alias("low"))
    exact_edges = skew_aware_join(
        documents.select("digest", col("doc_id").alias("high")), min_ids, ["digest"]
    )
    exact_edges = step(
        exact_edges.filter(col("high") != col("low")).select("high", "low")
    )

    distinct_docs = documents.join(
        broadcast_if_small(exact_edges.select(col("high").alias("doc_id"))),
        "doc_id",
        "anti",
    )
    exploded_trees = inline(arrays_zip("regions", "paths")).alias("region", "path")
    entries = distinct_docs.select(*ROW_KEY, "n_shingles", exploded_trees)
    region_sizes = (
        entries.groupBy("region")
        .agg(count("*").alias("population"))
        .filter(col("population") > 1)
    )
    members = step(
        skew_aware_join(entries, broadcast_if_small(step(region_sizes)), ["region"])
    )
    if members.isEmpty():
        return exact_edges

    candidate_keys = broadcast_if_small(step(members.select(*ROW_KEY).distinct()))
    shingle_sets = step(
        build_shingle_sets(
            texts.join(candidate_keys, list(ROW_KEY), "semi").dropDuplicates(
                ["doc_id"]
            ),
            similarity,
        )
    )
    candidate_pairs = (
        _find_nearest_neighbours(members, forest)
        .union(_pair_with_central_members(members, forest))
        .distinct()
    )
    verified_edges = step(
        verify_candidate_pairs(candidate_pairs, shingle_sets, similarity)
    )
    labelled = step(
        _with_component(
            members.select("region", "doc_id", "n_shingles"), verified_edges
        )
    )
    return exact_edges.union(verified_edges).union(
        step(links_across_components(labelled, shingle_sets, similarity, step))
    )


def _with_component(rows: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = rows.join(
        connected_components(edges).withColumnRenamed("node", "doc_id"),
        "doc_id",
        "left",
    )
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _find_nearest_neighbours(members: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Pair each document with its nearest lower-id and higher-id neighbours, by common prefix length over all trees."""
    sort_keys = ("region", "path", "doc_id")
    trees = (
        members.select(*sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    neighbours = map_batches(
        trees, partial(_find_leaf_neighbours, forest.leaf_size), _NEIGHBOUR_SCHEMA
    )
    pairs = neighbours.groupBy("high", "low").agg(
        F.sum(col("depth") + 1).alias("closeness")
    )
    endpoints = pairs.select(
        struct("closeness", "high", "low").alias("pair"),
        posexplode(array("high", "low")),
    )
    return (
        endpoints.groupBy("col", "pos")
        .agg(F.max("pair").alias("pair"))
        .select("pair.high", "pair.low")
    )


def _pair_with_central_members(
    members: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Pair each document with the most central member of its largest region.

    Edited copies are more similar to their original than to each other, and the original appears in more
    large regions than any copy. This connects most of a large cluster with one comparison per member.
    """
    large_regions = members.filter(col("population") > forest.leaf_size).select(
        "region", "doc_id", "population"
    )
    centrality = large_regions.groupBy("doc_id").agg(
        F.sum("population").alias("standing"),
        max_by("region", struct("population", "region")).alias("home"),
    )
    centre = max_by("doc_id", struct("standing", "doc_id")).alias("centre")
    centres = (
        large_regions.join(centrality, "doc_id")
        .groupBy(col("region").alias("home"))
        .agg(centre)
    )
    pairs = skew_aware_join(centrality, centres, ["home"]).filter(
        col("doc_id") != col("centre")
    )
    return pairs.select(
        greatest("doc_id", "centre").alias("high"),
        least("doc_id", "centre").alias("low"),
    )


def _compute_signatures(
    similarity: SimilarityConfig,
    n_trees: int,
    region_depth: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each row's shingle set size and digest, and its region and path in each tree."""
    n_hashes = n_trees * region_depth
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO).astype(
            np.uint32
        )
        | 1
    )
    rotations = (
        np.arange(n_trees)[:, None] * region_depth
        + np.arange(region_depth + PATH_DEPTH)
    ) % n_hashes
    for batch in split_batches_by_bytes(batches, max_bytes=_SIGNATURE_BATCH_BYTES):
        shingle_sets = similarity.sets_of(batch["text"])
        sizes = np.array(list(map(len, shingle_sets)))
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty]
        signatures = np.zeros((len(batch), n_hashes), np.uint64)
        for hash_index, multiplier in enumerate(multipliers):
            signatures[non_empty, hash_index] = np.minimum.reduceat(
                shingles * multiplier, starts
            )

        regions = np.arange(n_trees, dtype=np.uint64)
        paths = np.uint64(0)
        for level in rotations.T[:region_depth]:
            regions = mix64(regions * GOLDEN_RATIO + signatures[:, level])
        for level in rotations.T[region_depth:]:
            paths = paths << 8 | signatures[:, level] & 0xFF
        list_offsets = np.arange(len(batch) + 1) * n_trees
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ROW_KEY},
                "n_shingles": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingle_set.tobytes())
                    for shingle_set in shingle_sets
                ],
                "regions": to_list_array(regions.ravel().view(np.int64), list_offsets),
                "paths": to_list_array(paths.ravel().view(np.int64), list_offsets),
            }
        )


def _find_leaf_neighbours(
    leaf_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield pairs that share a leaf or are adjacent in the sorted trees, with their common prefix ``depth``."""
    for batch in batches:
        region, path, doc_id = (
            batch[name].to_numpy() for name in ("region", "path", "doc_id")
        )
        path_xor = (path[1:] ^ path[:-1]).view(np.uint64)
        prefix_lengths = sum(
            path_xor >> (8 * level) == 0 for level in range(PATH_DEPTH)
        )
        prefix_lengths = np.where(region[1:] == region[:-1], prefix_lengths, -1)
        # The deepest level at which a document's subtree still exceeds ``leaf_size``; its leaf is below that level.
        split_depth = reduce_windows(
            np.pad(prefix_lengths, leaf_size, constant_values=-1), leaf_size, np.minimum
        )
        split_depth = reduce_windows(split_depth, leaf_size + 1, np.maximum)
        for distance in range(1, leaf_size):
            depth = reduce_windows(prefix_lengths, distance, np.minimum)
            left = np.flatnonzero(
                depth > (-1 if distance == 1 else split_depth[: len(depth)])
            )
            endpoints = doc_id[left], doc_id[left + distance]
            yield pa.record_batch(
                {
                    "high": np.maximum(*endpoints),
                    "low": np.minimum(*endpoints),
                    "depth": depth[left],
                }
            )
