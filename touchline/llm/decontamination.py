"""Detect benchmark contamination in a corpus using word-level Wu-Manber search.

Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. The search
patterns are each benchmark item's n-grams of ``window_words`` words; a shorter item is a single n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from touchline.llm.arrays import to_binary_array, distinct, to_list_array, concat_ranges
from touchline.llm.corpus import ROW_KEY, join_by_row_key, pack_rows
from touchline.llm.words import LETTERS_AND_DIGITS, Words, split_batches_by_bytes
from touchline.llm.workers import configure_arrow_batch_size, shrinking
from touchline.llm.wu_manber import WuManber
from touchline.operators.skew import broadcast_if_small
from touchline.session import save_step, scratch_steps

_MATCH_COLUMNS = ("hit_words", "item_ids")
_SEARCH_RESULT_SCHEMA = (
    "n_words bigint, hit_words array<bigint>, item_ids array<string>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if it has n-gram matches and they cover at least ``min_hit_percent`` of its words.

    Tasks receive the benchmark in chunks of at most ``max_part_bytes`` plus one item. A larger
    benchmark takes multiple passes over the corpus, with the same result.
    """

    window_words: int = 13
    min_hit_percent: int = 5
    max_part_bytes: int = 8 * 2**20


class BenchmarkIndex:
    """An index of benchmark n-grams, with one matcher and one n-gram-to-items mapping per n-gram length."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = Words.of(items["text"].combine_chunks(), LETTERS_AND_DIGITS, lower=True)
        encoded = words.values.dictionary_encode()
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = encoded.dictionary
        token_ids = encoded.indices.to_numpy()
        widths = np.minimum(words.counts, window_words)
        self._searches: list[tuple[WuManber, pa.ListArray]] = []
        for width in distinct(widths[widths > 0]).tolist():
            starts = concat_ranges(
                words.bounds[:-1],
                np.where(widths == width, words.counts - width + 1, 0),
            )
            ngram_tokens = np.lib.stride_tricks.sliding_window_view(token_ids, width)[
                starts
            ].ravel()
            ngram_ids = (
                to_binary_array(ngram_tokens, np.arange(len(starts) + 1) * width)
                .dictionary_encode()
                .indices.to_numpy()
            )
            order = np.argsort(ngram_ids, kind="stable")
            offsets = np.searchsorted(ngram_ids[order], np.arange(ngram_ids.max() + 2))
            matcher = WuManber(token_ids, starts[order[offsets[:-1]]], width)
            self._searches.append(
                (matcher, to_list_array(words.text_of(starts[order]), offsets))
            )

    def search(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Return each text's word count, matched word positions and matched item ids."""
        words = Words.of(texts, LETTERS_AND_DIGITS, lower=True)
        token_ids = (
            pc.index_in(words.values, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        is_hit = np.zeros(len(token_ids), bool)
        text_item_pairs = [np.empty(0, np.int64)]
        for matcher, items_by_ngram in self._searches:
            starts, ngram_ids = matcher.find(token_ids)
            text_indices = words.text_of(starts)
            within_text = starts + matcher.width <= words.bounds[text_indices + 1]
            is_hit[starts[within_text, None] + np.arange(matcher.width)] = True
            text_indices, ngram_ids = np.divmod(
                distinct((text_indices << 32 | ngram_ids)[within_text]), 2**32
            )
            items = items_by_ngram.take(ngram_ids)
            text_item_pairs.append(
                np.repeat(text_indices, items.value_lengths().to_numpy()) << 32
                | items.flatten().to_numpy()
            )
        hits = np.flatnonzero(is_hit)
        text_indices, items = np.divmod(
            distinct(np.concatenate(text_item_pairs)), 2**32
        )
        return {
            "n_words": words.counts,
            "hit_words": to_list_array(
                hits - words.bounds[words.text_of(hits)],
                np.searchsorted(hits, words.bounds),
            ),
            "item_ids": to_list_array(
                self._item_ids.take(items),
                np.searchsorted(text_indices, np.arange(len(texts) + 1)),
            ),
        }


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Search every document for n-grams from ``benchmark``, which has ``item_id`` and ``text`` columns.

    Returns each row's key, ``n_words``, ``hit_words`` (zero-based positions of words covered by any
    match), ``item_ids`` (sorted strings), ``n_hit`` and ``contaminated``. Texts are never shuffled.

    Null text in either table is treated as empty. Rows with null or duplicate ids are searched
    independently. Item ids are deduplicated; an item with a null id produces hits but is not listed. Other
    columns are ignored. An empty corpus gives empty output, and an empty benchmark matches nothing.
    """
    return _flag_contamination(
        pack_rows(docs.select("doc_id", "text")), benchmark, rule
    ).select(
        *ROW_KEY,
        "n_words",
        sort_array("hit_words").alias("hit_words"),
        sort_array(array_distinct(array_compact("item_ids"))).alias("item_ids"),
        "n_hit",
        "contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag, keeping all columns.

    Rows are filtered map-side: a benchmark that fits in one chunk needs one scan and no shuffle.
    """
    return (
        _flag_contamination(pack_rows(docs), benchmark, rule)
        .filter(~col("contaminated"))
        .select("row.*")
    )


def _flag_contamination(
    packed_docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Add the matches from all benchmark chunks, ``n_hit`` and ``contaminated`` to the packed rows."""
    passes = (
        _search_index(packed_docs, BenchmarkIndex(chunk, rule.window_words))
        for chunk in _iter_benchmark_chunks(benchmark, rule)
    )
    results = next(passes)
    if (
        extra_matches := _run_search_passes(packed_docs.sparkSession, passes)
    ) is not None:
        results = join_by_row_key(results, broadcast_if_small(extra_matches))
        results = results.withColumns(
            {
                name: coalesce(array_union(name, f"more_{name}"), name)
                for name in _MATCH_COLUMNS
            }
        )
    n_hit = size("hit_words").cast("bigint")
    contaminated = (n_hit > 0) & (100 * n_hit >= rule.min_hit_percent * col("n_words"))
    return results.withColumns({"n_hit": n_hit, "contaminated": contaminated})


def _run_search_passes(
    spark: SparkSession, passes: Iterator[DataFrame]
) -> DataFrame | None:
    """Run the passes sequentially and materialize their matches by row key. Return None if there are no passes."""
    with scratch_steps(spark) as step:
        hits = [
            step(
                results.filter(size("hit_words") > 0).select(*ROW_KEY, *_MATCH_COLUMNS)
            )
            for results in passes
        ]
        aggregations = (
            flatten(collect_set(name)).alias(f"more_{name}") for name in _MATCH_COLUMNS
        )
        return (
            save_step(
                reduce(DataFrame.union, hits).groupBy(*ROW_KEY).agg(*aggregations)
            )
            if hits
            else None
        )


def _iter_benchmark_chunks(
    benchmark: DataFrame, rule: ContaminationRule
) -> Iterator[pa.Table]:
    """Collect the distinct items one chunk at a time. All chunk sizes are checked before any is collected."""
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter(col("text").isNotNull())
        .distinct()
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    total_bytes, max_item_bytes = (
        value or 0 for value in items.agg(F.sum(item_bytes), F.max(item_bytes)).first()
    )
    n_chunks = max(1, math.ceil(total_bytes / rule.max_part_bytes))
    while True:
        chunk_id = pmod(xxhash64("item_id", "text"), lit(n_chunks))
        chunk_sizes = items.groupBy(chunk_id).agg(F.sum(item_bytes).alias("bytes"))
        if (
            n_chunks == 1
            or chunk_sizes.filter(
                col("bytes") > rule.max_part_bytes + max_item_bytes
            ).isEmpty()
        ):
            return (items.filter(chunk_id == i).toArrow() for i in range(n_chunks))
        n_chunks += math.ceil(n_chunks / 4)


def _search_index(packed_docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    @arrow_udf(_SEARCH_RESULT_SCHEMA)
    @shrinking
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches_by_bytes(
            pa.record_batch([text], ["text"]) for text in texts
        ):
            yield pa.record_batch(index.search(batch["text"])).to_struct_array()

    configure_arrow_batch_size(packed_docs.sparkSession)
    # The UDF is marked nondeterministic only to stop the optimizer from re-evaluating it for a later filter.
    return packed_docs.withColumn(
        "found", search.asNondeterministic()("row.text")
    ).select(*packed_docs.columns, "found.*")
