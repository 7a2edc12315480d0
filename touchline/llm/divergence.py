"""Measure each source's vocabulary divergence from other sources and from its language as a whole.

Terms are runs of letters, with A to Z lowercased; every non-ASCII character counts as a letter.
A group is a (language, source) pair. Each has a smoothed distribution over its language's vocabulary,
in fixed point (scaled by 10^9), and distributions are compared by chi-squared in exact integer arithmetic.

Strings are materialised late. All counts, joins and rankings use a fixed-width digest of the term.
Only the vocabulary tracks the min and max term per digest. If those differ, there is a hash collision,
and only the colliding terms are regrouped by string. Strings are joined back for the reported terms only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from touchline.llm.arrays import segment_ids, run_offsets
from touchline.llm.words import LETTERS, Words, split_batches_by_bytes
from touchline.llm.workers import map_batches
from touchline.operators.skew import Transform, broadcast_if_small, skew_aware_join
from touchline.session import save_step, scratch_steps

FIXED_POINT_SCALE = 10**9
# Number of partial count rows a task buffers before merging and flushing them.
MAX_PENDING_COUNTS = 2**20
# Sources are compared in tiles of about TILE_TERMS terms by 2 * TILE_SOURCES sources.
TILE_TERMS = 2**13
TILE_SOURCES = 32
_TERM_KEY = ("digest", "part", "lang_id")
_COUNTS_SCHEMA = (
    "lang_id bigint, group_id bigint, term string, count bigint, documents bigint"
)


@dataclass(frozen=True)
class DivergenceRule:
    """A term must occur in at least ``min_documents`` rows of its language. ``smoothing`` is added to every count.

    ``top_terms`` are reported per group. ``digest_bits`` never affects results; fewer bits only cause more collisions.
    """

    min_documents: int = 3
    smoothing: int = 1
    top_terms: int = 200
    digest_bits: int = 64

    def __post_init__(self) -> None:
        if self.smoothing < 1 or not 1 <= self.digest_bits <= 64:
            raise ValueError(
                "smoothing must be positive and digest_bits between 1 and 64"
            )

    def share(self, count: Column, total: Column) -> Column:
        """Return a term's smoothed fixed-point probability (at least 1) over the ``n_terms`` of its language."""
        scaled = (count + self.smoothing).cast("decimal(20,0)") * FIXED_POINT_SCALE
        return 1 + call_function(
            "div", scaled, greatest(total + self.smoothing * col("n_terms"), lit(1))
        )


def audit_sources(
    docs: DataFrame, rule: DivergenceRule = DivergenceRule()
) -> DataFrame:
    """Return ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, using (p - q)^2 / q as the metric.

    Part ``pair`` compares each source with every other source (``item``) of its language, summed over the vocabulary.
    Part ``term`` lists a source's most overrepresented terms relative to its language. Ranks start at 1 per
    group and part, ordered by descending value and then by the item's bytes.

    A null text, language or source is treated as empty. A group without terms has a uniform distribution, and
    a language with an empty vocabulary has values of 0. Duplicate rows are all counted, and ids are unused. Each
    text is loaded in full by one Python worker. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        *(
            coalesce(col(n).cast("string"), lit("")).alias(n)
            for n in ("lang", "source", "text")
        )
    )
    with scratch_steps(docs.sparkSession) as step:
        group_keys = step(
            texts.select("lang", "source")
            .distinct()
            .withColumn("group_id", monotonically_increasing_id())
        )
        group_keys = step(
            skew_aware_join(
                group_keys,
                group_keys.groupBy("lang").agg(F.min("group_id").alias("lang_id")),
                ["lang"],
            )
        )
        texts = skew_aware_join(
            texts, broadcast_if_small(group_keys), ["lang", "source"]
        ).drop("lang", "source")
        vocabulary, counts = _count_vocabulary_terms(texts, rule, step)

        lang_stats = vocabulary.groupBy("lang_id").agg(
            F.count("*").alias("n_terms"), F.sum("uses").alias("lang_total")
        )
        totals = counts.groupBy("group_id").agg(F.sum("count").alias("total"))
        groups = skew_aware_join(
            group_keys.select("group_id", "lang_id"), lang_stats, ["lang_id"], "left"
        )
        groups = step(groups.join(totals, "group_id", "left").fillna(0))
        term_probs = skew_aware_join(
            counts, broadcast_if_small(groups.drop("lang_id")), ["group_id"]
        ).withColumns(
            {
                "p": rule.share(col("count"), col("total")),
                "q": rule.share(col("uses"), col("lang_total")),
            }
        )
        other_sources = group_keys.select(
            col("group_id").alias("other_id"), col("source").alias("item")
        )
        pairs = step(
            _rank_items(
                step(_pairwise_divergence(term_probs, groups, rule, step)).join(
                    other_sources, "other_id"
                ),
                "pair",
            )
        )
        terms = _rank_items(
            _top_overrepresented_terms(term_probs, vocabulary, rule, step), "term"
        ).filter(col("rank") <= rule.top_terms)
        return save_step(
            group_keys.join(pairs.union(terms), "group_id").drop("group_id", "lang_id")
        )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("group_id").orderBy(desc("value"), "item")
    )
    return items.select(
        "group_id", lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _count_vocabulary_terms(
    texts: DataFrame, rule: DivergenceRule, step: Transform
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary (``term`` and language-wide ``uses``) and each term's ``count`` per group, with ``uses``."""

    def compute_partial_counts(df: DataFrame) -> DataFrame:
        digest = shiftrightunsigned(xxhash64("term"), 64 - rule.digest_bits)
        return map_batches(df, _count_terms, _COUNTS_SCHEMA).withColumn(
            "digest", digest
        )

    by_language = compute_partial_counts(texts.withColumn("group_id", col("lang_id")))
    by_group = compute_partial_counts(texts)
    key = ["digest", "lang_id"]
    sums = (F.sum("count").alias("uses"), F.sum("documents").alias("documents"))
    is_frequent = col("documents") >= rule.min_documents
    # Collisions need no resolving if even the combined document count is below the threshold.
    digest_stats = (
        by_language.groupBy(key)
        .agg(F.min("term").alias("term"), F.max("term").alias("last"), *sums)
        .filter(is_frequent)
    )
    digests = step(
        digest_stats.withColumn("collides", col("term") != col("last")).drop("last")
    )
    vocabulary = (
        digests.filter(~col("collides")).drop("collides").withColumn("part", lit(0))
    )
    collisions = digests.filter("collides").select(key)
    if collisions.isEmpty():
        by_group = by_group.withColumn("part", lit(0))
    else:
        resolved = (
            by_language.join(broadcast_if_small(collisions), key, "semi")
            .groupBy(*key, "term")
            .agg(*sums)
        )
        resolved = step(
            resolved.withColumn(
                "part", F.row_number().over(Window.partitionBy(key).orderBy("term"))
            )
        )
        vocabulary = vocabulary.unionByName(resolved.filter(is_frequent))
        part_lookup = broadcast_if_small(resolved.select(*key, "term", "part"))
        by_group = by_group.join(part_lookup, [*key, "term"], "left").fillna(
            0, ["part"]
        )
    counts = step(
        by_group.groupBy(*_TERM_KEY, "group_id").agg(F.sum("count").alias("count"))
    )
    return vocabulary, step(
        skew_aware_join(
            counts, vocabulary.select(*_TERM_KEY, "uses").hint("merge"), _TERM_KEY
        )
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term (``count``) and document (``documents``) frequencies per group, pre-aggregated across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in split_batches_by_bytes(batches):
        pending.append(_count_batch(batch))
        if sum(map(len, pending)) >= MAX_PENDING_COUNTS:
            yield _merge_counts(pending)
            pending = []
    if pending:
        yield _merge_counts(pending)


def _count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    batch = batch.sort_by("group_id")
    words = Words.of(batch["text"], LETTERS, lower=True)
    encoded = words.values.dictionary_encode()
    term_idx, doc_idx = np.divmod(
        np.sort(
            encoded.indices.to_numpy() * np.int64(len(batch))
            + segment_ids(words.counts)
        ),
        len(batch),
    )
    runs = run_offsets(term_idx, batch["group_id"].to_numpy()[doc_idx])
    term_counts = {
        "term": encoded.dictionary.take(term_idx[runs[:-1]]).view(pa.string()),
        "count": np.diff(runs),
        "documents": np.diff(np.searchsorted(run_offsets(term_idx, doc_idx), runs)),
    }
    return pa.record_batch(
        {name: batch[name].take(doc_idx[runs[:-1]]) for name in ("lang_id", "group_id")}
        | term_counts
    )


def _merge_counts(counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(counts)
    term_idx, group_idx = (
        combined[name].dictionary_encode().indices.to_numpy()
        for name in ("term", "group_id")
    )
    keys = term_idx.astype(np.int64) << 32 | group_idx
    order = np.argsort(keys)
    starts = run_offsets(keys[order])[:-1]
    sums = {
        name: np.add.reduceat(combined[name].to_numpy()[order], starts)
        for name in ("count", "documents")
    }
    return pa.record_batch(
        {
            name: combined[name].take(order[starts])
            for name in ("lang_id", "group_id", "term")
        }
        | sums
    )


def _top_overrepresented_terms(
    term_probs: DataFrame, vocabulary: DataFrame, rule: DivergenceRule, step: Transform
) -> DataFrame:
    """Return the terms at or above their group's top-k cutoff. Only these are joined to their strings, which break ties."""
    excess = col("p") - col("q")
    value = call_function("div", excess * excess, "q").alias("value")
    scored = term_probs.filter(excess > 0).select("group_id", *_TERM_KEY, value)
    # Spark also applies a row_number limit before the shuffle, so groups with many terms stay cheap.
    row_number = F.row_number().over(
        Window.partitionBy("group_id").orderBy(desc("value"))
    )
    top_values = scored.select("group_id", "value", row_number.alias("place")).filter(
        col("place") <= rule.top_terms
    )
    cutoffs = step(top_values.groupBy("group_id").agg(F.min("value").alias("cutoff")))
    candidates = skew_aware_join(
        scored, broadcast_if_small(cutoffs), ["group_id"]
    ).filter(col("value") >= col("cutoff"))
    return skew_aware_join(
        candidates,
        vocabulary.select(*_TERM_KEY, col("term").alias("item")).hint("merge"),
        _TERM_KEY,
    )


def _pairwise_divergence(
    term_probs: DataFrame, groups: DataFrame, rule: DivergenceRule, step: Transform
) -> DataFrame:
    """Compute the divergence ``value`` of each ``group_id`` from each ``other_id`` of the same language.

    To avoid a self-join on terms, terms are hashed into buckets and sources into blocks. Each tile (one bucket,
    two blocks) produces partial sums, so the work per task is bounded for any number of terms and sources.
    """
    block_counts = groups.groupBy("lang_id").agg(
        ceil(F.count("*") / TILE_SOURCES).alias("n_blocks")
    )
    group_blocks = step(
        skew_aware_join(groups, block_counts, ["lang_id"]).select(
            *("group_id", "lang_id", "n_terms", "n_blocks"),
            pmod(xxhash64("group_id"), "n_blocks").alias("block"),
            greatest(ceil(col("n_terms") / TILE_TERMS), lit(1)).alias("n_buckets"),
            rule.share(lit(0), col("total")).alias("p"),
        )
    )
    block_lookup = broadcast_if_small(
        group_blocks.select("group_id", "block", "n_blocks", "n_buckets")
    )
    observed = skew_aware_join(
        term_probs.select("group_id", *_TERM_KEY, "p"), block_lookup, ["group_id"]
    )
    # In every tile, a row with a null digest carries a group's default probability for unseen terms.
    defaults = group_blocks.withColumn(
        "bucket", explode(sequence(lit(0), col("n_buckets") - 1))
    )
    cells = observed.withColumn("bucket", pmod("digest", "n_buckets")).unionByName(
        defaults, allowMissingColumns=True
    )
    replicated = cells.withColumn(
        "other", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    tiles = replicated.withColumns(
        {"row": least("block", "other"), "column": greatest("block", "other")}
    )
    by_tile = tiles.drop("other", "n_blocks", "n_buckets").groupBy(
        "bucket", "lang_id", "row", "column"
    )
    partial_sums = by_tile.applyInArrow(
        _compare_tile, "group_id bigint, other_id bigint, value bigint"
    )
    return partial_sums.groupBy("group_id", "other_id").agg(
        F.sum("value").alias("value")
    )


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Compute one tile's partial divergence for each pair of groups.

    Bucket 0 adds a baseline that treats all terms as unseen in both groups. Each bucket corrects it for its own terms.
    """
    groups = tile.filter(pc.is_null(tile["digest"])).sort_by("group_id")
    observed = tile.filter(pc.is_valid(tile["digest"]))
    group_ids, default_probs, block_ids = (
        groups[name].to_numpy() for name in ("group_id", "p", "block")
    )
    digest_idx = (
        observed["digest"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    terms = pa.array(digest_idx << 32 | observed["part"].to_numpy()).dictionary_encode()
    probs = np.tile(default_probs, (len(terms.dictionary), 1))
    probs[
        terms.indices.to_numpy(),
        np.searchsorted(group_ids, observed["group_id"].to_numpy()),
    ] = observed["p"].to_numpy()

    (tile_info,), baseline = groups.slice(0, 1).to_pylist(), _chi_squared(
        default_probs[:, None], default_probs
    )
    values = baseline * (tile_info["n_terms"] if tile_info["bucket"] == 0 else 0)
    for i in range(len(group_ids)):
        seen_probs = probs[probs[:, i] != default_probs[i]]
        values[i] += (_chi_squared(seen_probs[:, [i]], seen_probs) - baseline[i]).sum(0)
        values[:, i] += (
            _chi_squared(default_probs, seen_probs[:, [i]]) - baseline[:, i]
        ).sum(0, where=seen_probs == default_probs)
    pairing_keys = group_ids if tile_info["row"] == tile_info["column"] else block_ids
    left, right = np.nonzero(pairing_keys[:, None] != pairing_keys)
    return pa.table(
        {
            "group_id": group_ids[left],
            "other_id": group_ids[right],
            "value": values[left, right],
        }
    )


def _chi_squared(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q
