"""Merkle manifests: a root digest that commits to a whole corpus, and an inclusion proof for each document.

Every row is a leaf. Each language has a tree over its leaves in id order, and the subroots of those
trees are the leaves of a top-level tree. A parent is the SHA-256 of the hexadecimal digests of a group
of consecutive sibling nodes.

Each level is one DataFrame. Window functions fetch each node's neighbours at fixed offsets, and the
node's sibling index and the sibling group's size mask out non-siblings. The parent hash is computed on
the first child's row. Window partitions hold a few hundred nodes, so a language of any size is spread
across all tasks. Texts are hashed map-side, and only digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from touchline.operators.skew import broadcast_if_small, skew_aware_join
from touchline.session import save_step, scratch_steps

RUNS_PER_WINDOW = 64
_PROOF_TYPE = "array<struct<before:binary,after:binary>>"
_NODE_KEY = ("tree", "position")


@dataclass(frozen=True)
class TreeLayout:
    """Leaves hash the ``fields`` columns. Each ``group_by`` value has a tree with up to ``fan_out`` children per node."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    fan_out: int = 8

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("A run must have room for at least two nodes")

    def leaf(self) -> Column:
        """Hash a row's fields, encoding each as ``<byte length>:<text>``, or ``-`` if null."""
        values = (col(name).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return unhex(
            sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)
        )


def build_manifest(docs: DataFrame, layout: TreeLayout = TreeLayout()) -> DataFrame:
    """Build one entry per row: ``doc_id``, ``tree``, ``position``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    Digests are 32 bytes. A proof has one step per level from the leaf up, with the digests of the siblings
    ``before`` and ``after``. An incomplete last sibling group is hashed like any other, but a single-node
    tree uses that node as its root.

    Null ids and groups sort first. Rows that share an id are ordered by leaf digest, and duplicate rows each
    get an entry. Null and empty texts hash differently; a long text is held in memory once, in the JVM.
    Other columns are ignored, and empty input produces no entries.
    """
    # The "=" prefix distinguishes the empty-string group from the null group and preserves their sort order.
    tree = coalesce(
        concat(lit("="), col(layout.group_by).cast("string")), lit("")
    ).alias("tree")
    leaves = docs.select(
        tree, col("doc_id").cast("bigint").alias("key"), layout.leaf().alias("digest")
    )
    group_trees, top_tree = _build_tree_tiers(leaves, layout)

    empty_proof = array().cast(_PROOF_TYPE).alias("proof")
    subroot_proofs = top_tree.prove(
        top_tree.roots().select("tree", empty_proof, col("digest").alias("root"))
    )
    entries = group_trees.prove(
        subroot_proofs.select(
            col("key").alias("tree"), "proof", col("digest").alias("subroot"), "root"
        )
    )
    renamed = entries.withColumnsRenamed({"key": "doc_id", "digest": "leaf"})
    return renamed.select("doc_id", *_NODE_KEY, "leaf", "subroot", "root", "proof")


def verify_documents(
    docs: DataFrame, manifest: DataFrame, layout: TreeLayout = TreeLayout()
) -> DataFrame:
    """Return each row's manifest entry, the ``folded_root`` computed from the row and proof, and a ``verified`` flag.

    ``docs`` may be any subset of the corpus. A row matches the first entry with the same leaf digest, falling
    back to the first with the same id (null-safe). Unmatched rows get nulls and are not verified. Rows are
    verified independently, other columns are ignored, and empty input produces empty output.
    """
    null_safe_id = struct(col("doc_id").cast("bigint").alias("doc_id")).alias("id")
    entries = manifest.select(
        null_safe_id, col("leaf").alias("presented"), struct(*_NODE_KEY).alias("node")
    )
    rows = docs.select(null_safe_id, layout.leaf().alias("presented"))
    with scratch_steps(docs.sparkSession) as step:
        entries = step(entries)
        for join_key in ("presented", "id"):
            first_entries = entries.groupBy(join_key).agg(
                F.min("node").alias(f"by_{join_key}")
            )
            rows = skew_aware_join(
                rows, first_entries.hint("merge"), [join_key], "left"
            )
        node = coalesce("by_presented", "by_id")
        rows = save_step(
            rows.select(
                "id.doc_id",
                "presented",
                *(node[name].alias(name) for name in _NODE_KEY),
            )
        )
    with_proofs = skew_aware_join(
        rows, manifest.drop("doc_id").hint("merge"), _NODE_KEY, "left"
    )
    with_roots = with_proofs.withColumn(
        "folded_root", compute_root_from_proof(col("presented"), col("proof"))
    ).drop("presented")
    return with_roots.withColumn(
        "verified", (col("folded_root") == col("root")).eqNullSafe(True)
    )


def recompute_root(
    manifest: DataFrame, layout: TreeLayout = TreeLayout()
) -> str | None:
    """Recompute the hexadecimal root from a manifest's leaves, or return None if it is empty.

    Stored roots and proofs are not trusted, so adding or removing entries changes the result.
    """
    leaves = manifest.select(
        "tree", col("doc_id").alias("key"), col("leaf").alias("digest")
    )
    _, top_tree = _build_tree_tiers(leaves, layout)
    root = top_tree.roots().select(hexadecimal("digest")).first()
    return root[0] if root else None


def diff_against_manifest(
    docs: DataFrame, manifest: DataFrame, layout: TreeLayout = TreeLayout()
) -> DataFrame:
    """Return ``n_missing``, ``n_unrecorded`` and ``change`` for each ``doc_id`` whose rows differ from the manifest.

    A proof shows that a row belongs to the corpus, but not that the corpus is complete; an empty diff does.
    The change is ``removed`` or ``added`` if rows are only missing or only unrecorded, else ``altered``. Duplicate
    rows are counted individually, and null is treated as a regular id. Other columns are ignored; if ``docs`` is
    empty, every entry is reported as removed. Only digests are shuffled, after partial aggregation.
    """
    actual = docs.select(
        col("doc_id").cast("bigint"),
        layout.leaf().alias("leaf"),
        lit(1).alias("surplus"),
    )
    combined = actual.union(manifest.select("doc_id", "leaf", lit(-1)))
    surplus = col("surplus")
    missing = col("n_missing")
    unrecorded = col("n_unrecorded")
    mismatches = (
        combined.groupBy("doc_id", "leaf")
        .agg(F.sum(surplus).alias("surplus"))
        .filter(surplus != 0)
    )
    counts = mismatches.groupBy("doc_id").agg(
        F.sum(greatest(-surplus, lit(0))).alias("n_missing"),
        F.sum(greatest(surplus, lit(0))).alias("n_unrecorded"),
    )
    change = (
        when(unrecorded == 0, "removed")
        .when(missing == 0, "added")
        .otherwise("altered")
    )
    return counts.withColumn("change", change)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: _hash_children(step["before"], node, step["after"]),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof into one digest, level by level and from left to right."""
    return _hash_children(
        aggregate(
            proof,
            lit(b""),
            lambda acc, step: concat(acc, step["before"], step["after"]),
        )
    )


def hexadecimal(digest: Column | str) -> Column:
    return lower(F.hex(digest))


def _hash_children(*children: Column | str) -> Column:
    return unhex(sha2(hexadecimal(concat(*children)), 256))


def _build_tree_tiers(
    leaves: DataFrame, layout: TreeLayout
) -> tuple[_MerkleForest, _MerkleForest]:
    """Build the per-group trees and the top-level tree over their subroots."""
    group_trees = _MerkleForest.over(leaves, layout.fan_out)
    subroots = group_trees.roots().select(
        lit("").alias("tree"), col("tree").alias("key"), "digest"
    )
    return group_trees, _MerkleForest.over(subroots, layout.fan_out)


@dataclass(frozen=True)
class _MerkleForest:
    """Materialized levels, leaves first. A node has its ``tree``, ``position``, ``digest`` and level ``width``."""

    levels: list[DataFrame]
    fan_out: int

    @classmethod
    def over(cls, leaves: DataFrame, fan_out: int) -> _MerkleForest:
        """Build one tree per ``tree`` value from the ``digest`` of its leaves, ordered by ``key``."""
        forest = cls([_assign_leaf_positions(leaves)], fan_out)
        max_width = forest.levels[0].agg(F.max("width")).first()[0] or 0
        while fan_out ** (len(forest.levels) - 1) < max_width:
            first_children = forest._with_siblings(forest.levels[-1]).filter(
                col("position") % fan_out == 0
            )
            parents = first_children.select(
                "tree",
                col("parent").alias("position"),
                expr(f"(width + {fan_out - 1}) div {fan_out}").alias("width"),
                _hash_children("digest", "after").alias("digest"),
            )
            forest.levels.append(save_step(parents))
        return forest

    def roots(self) -> DataFrame:
        roots_per_level = (
            level.filter(col("width") == 1).select("tree", "digest")
            for level in self.levels
        )
        return reduce(DataFrame.union, roots_per_level)

    def prove(self, root_proofs: DataFrame) -> DataFrame:
        """Return the leaves with their ``proof``, given each ``tree``'s root proof and any columns to propagate."""
        root_proofs = save_step(root_proofs)
        parents = None
        for level in reversed(self.levels):
            with_proofs = level.filter(col("width") == 1).join(root_proofs, "tree")
            if parents is not None:
                children = self._with_siblings(level).join(
                    parents.hint("merge"), ["tree", "parent"]
                )
                extended_proof = array_prepend("proof", struct("before", "after"))
                with_proofs = with_proofs.union(
                    children.withColumn("proof", extended_proof).select(
                        *with_proofs.columns
                    )
                )
            parents = with_proofs.select(
                col("position").alias("parent"), *root_proofs.columns
            )
        return with_proofs

    def _with_siblings(self, level: DataFrame) -> DataFrame:
        """Return non-root nodes with their ``parent`` and the sibling digests ``before`` and ``after`` them."""
        window_bucket = expr(f"position div {self.fan_out * RUNS_PER_WINDOW}")
        window = Window.partitionBy(window_bucket, "tree").orderBy("position")
        sibling_index = col("position") % self.fan_out
        offsets = range(1, self.fan_out)
        empty = lit(b"")
        group_size = least(
            lit(self.fan_out), col("width") - col("position") + sibling_index
        )
        before = (
            when(sibling_index >= n, lag("digest", n).over(window)).otherwise(empty)
            for n in reversed(offsets)
        )
        after = (
            when(
                sibling_index + n < group_size, lead("digest", n).over(window)
            ).otherwise(empty)
            for n in offsets
        )
        return level.filter(col("width") > 1).withColumns(
            {
                "parent": expr(f"position div {self.fan_out}"),
                "before": concat(*before),
                "after": concat(*after),
            }
        )


def _assign_leaf_positions(leaves: DataFrame) -> DataFrame:
    """Materialize the leaves with their ``position`` in their tree and the tree's ``width``.

    Each range partition is numbered independently, then offset by the leaf count of earlier partitions.
    The partitions are materialized in between, so that a task retry cannot change their boundaries.
    """
    sort_keys = ("tree", "key", "digest")
    with scratch_steps(leaves.sparkSession) as step:
        # Break ties by input partition id, so heavily duplicated rows are spread over many range partitions.
        partitioned = step(
            leaves.withColumn("origin", spark_partition_id())
        ).repartitionByRange(*sort_keys, "origin")
        index_cols = {
            "range": spark_partition_id(),
            "place": monotonically_increasing_id(),
        }
        indexed = step(
            partitioned.sortWithinPartitions(*sort_keys)
            .withColumns(index_cols)
            .drop("origin")
        )
        tree_window = Window.partitionBy("tree")
        ranges = indexed.groupBy("tree", "range").agg(
            F.min("place").alias("first"), count("*").alias("size")
        )
        offset = (
            F.sum("size").over(tree_window.orderBy("range"))
            - col("size")
            - col("first")
        )
        offsets = step(
            ranges.select(
                "tree",
                "range",
                offset.alias("shift"),
                F.sum("size").over(tree_window).alias("width"),
            )
        )
        with_offsets = skew_aware_join(
            indexed, broadcast_if_small(offsets), ["tree", "range"]
        )
        return save_step(
            with_offsets.select(
                *sort_keys, (col("place") + col("shift")).alias("position"), "width"
            )
        )
