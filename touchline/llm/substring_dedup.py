"""Substring deduplication: remove passages that occur in an earlier document, using seed-and-extend.

1. Winnowing assigns every window of ``min_words`` words an anchor: its n-gram of ``seed_words`` words
   with the minimum hash. Identical windows have the same anchor, and adjacent windows usually share one.
2. Only anchors found in multiple documents are kept. Each occurrence (site) carries an excerpt: the words
   of all windows that selected it.
3. Every site is joined to one site in the anchor's earliest document, avoiding an all-pairs join. The match
   is extended word by word in both directions and kept if it reaches ``min_words``.
4. Later documents may overlap more with each other than with the earliest, so each window left unmatched
   by step 3 is reseeded with its full hash and matched against the other unmatched windows of its anchor.
5. Overlapping or adjacent matches are merged into maximal repeats.

Winnowing is based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from touchline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_values_and_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    reduce_windows,
    window_hashes,
)
from touchline.llm.corpus import ROW_KEY, join_by_row_key, select_keyed_texts, pack_rows
from touchline.llm.words import Words, split_batches_by_bytes
from touchline.llm.workers import map_batches, shrinking
from touchline.operators.skew import broadcast_if_small, skew_aware_join
from touchline.session import save_step, scratch_steps

_SITE_SCHEMA = "doc_id bigint, text_key bigint, anchor bigint, seed_at bigint, excerpt binary, starts array<bigint>"
_EXTENDED_MATCH_SCHEMA = (
    "doc_id bigint, text_key bigint, anchor bigint, starts array<bigint>, "
    "offset bigint, length bigint, source_id bigint, window bigint"
)


@dataclass(frozen=True)
class RepeatRule:
    """Repeat detection settings. ``min_words`` is the minimum repeat length; ``seed_words`` only affects performance."""

    min_words: int = 50
    seed_words: int = 16

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("seed_words must lie between 1 and min_words")


def find_repeats(docs: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Find the maximal word spans covered by windows that also occur in a document with a smaller ``doc_id``.

    Returns one row per span: the row key, the word positions ``start`` and ``end`` (exclusive), and
    ``source_id``, the earliest document matched by any part of the span. Words are split on ASCII whitespace
    and compared without normalization. Passages repeated within one document, or between rows with the same
    id, do not count as repeats. Rows with a null id are ignored.
    """
    texts = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    with scratch_steps(docs.sparkSession) as step:
        anchors = step(
            map_batches(
                texts, partial(_list_anchors, rule), "doc_id bigint, anchor bigint"
            )
        )
        shared_anchors = step(_find_shared_keys(anchors, "anchor"))
        candidates = skew_aware_join(anchors, shared_anchors, ["anchor"])
        anchors_by_doc = step(
            candidates.groupBy("doc_id").agg(collect_set("anchor").alias("anchors"))
        )
        sites = step(
            map_batches(
                texts.join(broadcast_if_small(anchors_by_doc), "doc_id"),
                partial(_extract_sites, rule),
                _SITE_SCHEMA,
            )
        )
        site_pairs = skew_aware_join(
            sites, step(_select_source_sites(sites, shared_anchors)), ["anchor"]
        )
        extended = step(
            map_batches(
                site_pairs, partial(_extend_matches, rule), _EXTENDED_MATCH_SCHEMA
            )
        )
        unmatched = extended.filter(col("window").isNotNull()).drop("source_id")
        reseeded = skew_aware_join(
            unmatched,
            _find_shared_keys(unmatched, "window", "anchor"),
            ["window", "anchor"],
        )
        matches = extended.unionByName(reseeded).filter(
            col("source_id") < col("doc_id")
        )
        return save_step(_merge_matches_into_runs(matches))


def remove_repeats(docs: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Return each original ``row`` as a struct, with ``n_words``, ``n_removed`` and the deduplicated ``text``.

    Spans from ``find_repeats`` are removed along with their trailing whitespace; all other text is unchanged.
    Repeats are detected on the input, so the earliest copy is kept. A null text stays null and has zero
    words. Each text, however long, is loaded in full by a single Python worker. Every row is returned
    regardless of its other columns, and empty input produces empty output.
    """
    span_bounds = sort_array(flatten(collect_list(array("start", "end")))).alias(
        "edges"
    )
    spans_by_row = broadcast_if_small(
        save_step(find_repeats(docs, rule).groupBy(*ROW_KEY).agg(span_bounds))
    )
    remove_spans_udf = arrow_udf(
        shrinking(_remove_word_spans), "n_words bigint, n_removed bigint, text string"
    )
    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for a downstream filter.
    deduplicated = remove_spans_udf.asNondeterministic()("row.text", "edges").alias(
        "left"
    )
    return (
        join_by_row_key(pack_rows(docs), spans_by_row)
        .select("row", deduplicated)
        .select("row", "left.*")
    )


def drop_repeats(docs: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Remove repeats from ``text`` and drop the rows of ``docs`` that consist entirely of repeats.

    An integral ``n_chars`` column is recomputed where the text changed; any other type is left unchanged.
    """
    n_removed = col("n_removed")
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns and isinstance(
        docs.schema["n_chars"].dataType, IntegralType
    ):
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(n_removed > 0, length).otherwise(col("row.n_chars"))
        )
    deduplicated = remove_repeats(docs, rule).filter(
        (n_removed == 0) | (n_removed < col("n_words"))
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def _find_shared_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur in multiple documents, each with its smallest ``doc_id`` as ``source_id``."""
    doc_id_ranges = df.groupBy(*keys).agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    return doc_id_ranges.filter(col("source_id") < col("last_id")).drop("last_id")


def _select_source_sites(sites: DataFrame, shared_anchors: DataFrame) -> DataFrame:
    """Select one site per anchor from the anchor's earliest document."""
    source_docs = broadcast_if_small(
        shared_anchors.withColumnRenamed("source_id", "doc_id")
    )
    aliases = {
        "doc_id": "source_id",
        "seed_at": "source_seed_at",
        "excerpt": "source_excerpt",
    }
    source = F.min(
        struct(*(col(name).alias(alias) for name, alias in aliases.items()))
    ).alias("source")
    return (
        sites.join(source_docs, ["anchor", "doc_id"], "semi")
        .groupBy("anchor")
        .agg(source)
        .select("anchor", "source.*")
    )


def _merge_matches_into_runs(matches: DataFrame) -> DataFrame:
    exploded = matches.select(
        *ROW_KEY, "source_id", "offset", "length", explode("starts").alias("site")
    )
    start = col("site") + col("offset")
    spans = exploded.groupBy(*ROW_KEY, start.alias("start")).agg(
        F.max(start + col("length")).alias("end"), F.min("source_id").alias("source_id")
    )
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gaps = spans.withColumn("gap", col("start") > prev_max_end)
    with_run_ids = with_gaps.withColumn(
        "run",
        count_if("gap").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    run_aggs = (
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("source_id").alias("source_id"),
    )
    return with_run_ids.groupBy(*ROW_KEY, "run").agg(*run_aggs).drop("run")


def _winnow(batch: pa.RecordBatch, words: Words, rule: RepeatRule) -> pa.Table:
    """Return each site's row key, ``anchor``, excerpt range (``first``, ``length``) and seed offset in it (``seed_at``)."""
    seed_hashes = window_hashes(words.hashes(), rule.seed_words)
    # Pack the position into the low 32 bits so that the minimum identifies the leftmost seed with the smallest hash.
    sort_keys = seed_hashes >> 32 << 32 | np.arange(len(seed_hashes), dtype=np.uint64)
    window_starts = words.window_starts(rule.min_words)
    min_positions = (
        reduce_windows(sort_keys, rule.min_words - rule.seed_words + 1, np.minimum)[
            window_starts
        ]
        % 2**32
    ).astype(np.int64)
    run_bounds = run_offsets(min_positions)
    excerpt_starts = window_starts[run_bounds[:-1]]
    seed_positions = min_positions[run_bounds[:-1]]
    key_cols = {
        name: batch[name].take(words.text_of(excerpt_starts)) for name in ROW_KEY
    }
    excerpt_cols = {
        "first": excerpt_starts,
        "length": np.diff(run_bounds) + rule.min_words - 1,
        "seed_at": seed_positions - excerpt_starts,
    }
    return pa.table(
        key_cols | {"anchor": seed_hashes[seed_positions].view(np.int64)} | excerpt_cols
    )


def _list_anchors(
    rule: RepeatRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        sites = _winnow(batch, Words.of(batch["text"]), rule)
        yield from sites.group_by(["doc_id", "anchor"], use_threads=False).aggregate(
            []
        ).to_batches()


def _extract_sites(
    rule: RepeatRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the sites of the requested anchors, merging a document's identical sites into one row with all ``starts``."""
    for batch in split_batches_by_bytes(batches):
        words = Words.of(batch["text"])
        sites = _winnow(batch, words, rule)
        sites = sites.filter(pc.is_in(sites["anchor"], batch["anchors"].flatten()))
        excerpt_starts = sites["first"].to_numpy()
        sites = sites.append_column(
            "excerpt", words.joined(excerpt_starts, sites["length"].to_numpy())
        )
        sites = sites.append_column(
            "start",
            pa.array(excerpt_starts - words.bounds[words.text_of(excerpt_starts)]),
        )
        keys = [*ROW_KEY, "anchor", "seed_at", "excerpt"]
        merged = sites.group_by(keys, use_threads=False).aggregate([("start", "list")])
        yield from merged.select([*keys, "start_list"]).rename_columns(
            [*keys, "starts"]
        ).to_batches()


def _extend_matches(
    rule: RepeatRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each site's match with its source if it reaches ``min_words``, and the hash of each unmatched window."""
    for batch in split_batches_by_bytes(batches, "excerpt"):
        words = Words.of(batch["excerpt"])
        source_words = Words.of(batch["source_excerpt"])
        seed_at = batch["seed_at"].to_numpy()
        source_seed_at = batch["source_seed_at"].to_numpy()
        positions = words.bounds[:-1] + seed_at
        source_positions = source_words.bounds[:-1] + source_seed_at
        max_forward = np.minimum(
            words.counts - seed_at, source_words.counts - source_seed_at
        )
        start = seed_at - _count_matching_words(
            words,
            source_words,
            positions - 1,
            source_positions - 1,
            np.minimum(seed_at, source_seed_at),
            -1,
        )
        end = seed_at + _count_matching_words(
            words, source_words, positions, source_positions, max_forward, 1
        )

        site_idx = np.flatnonzero(end - start >= rule.min_words)
        yield _build_match_batch(
            batch,
            site_idx,
            start[site_idx],
            (end - start)[site_idx],
            source_id=batch["source_id"].take(site_idx),
        )

        window_starts = words.window_starts(rule.min_words)
        site_idx = words.text_of(window_starts)
        offset = window_starts - words.bounds[site_idx]
        is_unmatched = (offset < start[site_idx]) | (
            offset + rule.min_words > end[site_idx]
        )
        hashes = window_hashes(words.hashes(), rule.min_words)[
            window_starts[is_unmatched]
        ].view(np.int64)
        yield _build_match_batch(
            batch,
            site_idx[is_unmatched],
            offset[is_unmatched],
            np.full(len(hashes), rule.min_words),
            window=hashes,
        )


def _count_matching_words(
    words: Words,
    source_words: Words,
    positions: np.ndarray,
    source_positions: np.ndarray,
    max_words: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count consecutive equal words from ``positions`` and ``source_positions`` in ``direction``, up to ``max_words``."""
    pair_idx = segment_ids(max_words)
    offset = concat_ranges(0, max_words)
    values = words.values.take(positions[pair_idx] + direction * offset)
    source_values = source_words.values.take(
        source_positions[pair_idx] + direction * offset
    )
    is_mismatch = np.asarray(pc.not_equal(values, source_values))
    match_lengths = max_words.copy()
    np.minimum.at(match_lengths, pair_idx[is_mismatch], offset[is_mismatch])
    return match_lengths


def _build_match_batch(
    batch: pa.RecordBatch,
    site_idx: np.ndarray,
    offset: np.ndarray,
    length: np.ndarray,
    **match_cols: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    site_cols = {
        name: batch[name].take(site_idx) for name in (*ROW_KEY, "anchor", "starts")
    }
    null_defaults = dict.fromkeys(
        ("source_id", "window"), pa.nulls(len(site_idx), pa.int64())
    )
    return pa.record_batch(
        site_cols | {"offset": offset, "length": length} | null_defaults | match_cols
    )


def _remove_word_spans(
    columns: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Remove word spans from texts. Each text's ``edges`` holds alternating span start and end positions."""
    for batch in split_batches_by_bytes(
        pa.record_batch(list(pair), ["text", "edges"]) for pair in columns
    ):
        words, (data, text_offsets) = Words.of(batch["text"]), to_values_and_offsets(
            batch["text"]
        )
        text_idx = segment_ids(
            batch["edges"].value_lengths().fill_null(0).to_numpy() // 2
        )
        start, end = (
            batch["edges"].flatten().to_numpy().reshape(-1, 2).T
            + words.bounds[text_idx]
        )
        first_byte = words.byte_starts[start]
        n_bytes = (
            np.minimum(
                np.append(words.byte_starts, len(data))[end], text_offsets[text_idx + 1]
            )
            - first_byte
        )
        n_removed_words, n_removed_bytes = (
            np.bincount(text_idx, n, len(batch)).astype(np.int64)
            for n in (end - start, n_bytes)
        )
        remaining_text = to_binary_array(
            np.delete(data, concat_ranges(first_byte, n_bytes)),
            text_offsets - lengths_to_offsets(n_removed_bytes),
        )
        remaining_text = pc.if_else(
            batch["text"].is_valid(), remaining_text.view(pa.string()), None
        )
        yield pa.StructArray.from_arrays(
            [words.counts, n_removed_words, remaining_text],
            ["n_words", "n_removed", "text"],
        )
