"""Language-model scoring by online logistic context mixing.

Each text is normalized (ASCII letters lowercased, words separated by single spaces, a line feed as the
end marker) and modelled bit by bit. Each bit's probability is computed in three stages:

1. Each predictor looks up a different context (the last few bytes, or the current word prefix) in the
   exact counts from the whole training corpus, and outputs the log-odds of the bit.
2. A mixer takes a weighted sum of the log-odds. A gate, the position in the word, selects the weight set.
   The weights are updated by online gradient descent, with a separate copy for each text.
3. An adaptive probability map calibrates the mixed probability against observed frequencies.

A full context is a byte together with its longest context. It determines the gate and every predictor's
output. Most full contexts are repeats, so they are deduplicated before lookup. The initial weights and
the map are fitted on their corpus counts, which covers every byte without rescanning the corpus.

Based on Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). At every
stage, log-odds refer to the observed bit; negate them to get those of the opposite bit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from touchline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_values_and_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from touchline.llm.context_counts import (
    PAGES_SCHEMA,
    LOG_ODDS_SCALE,
    ContextCounts,
    ShardSplits,
    DistinctPairs,
    numbered,
    unpack_page_values,
    count_unique,
)
from touchline.llm.corpus import ROW_KEY, ASCII_WHITESPACE, select_keyed_texts
from touchline.llm.workers import map_batches
from touchline.operators.skew import Transform
from touchline.session import default_settings, save_step, scratch_steps

END_BYTE = ord("\n")
HISTORY_BYTES = 7
N_GATES = HISTORY_BYTES + 1
# Weights are updated after every block of BLOCK_BYTES bytes. LANES texts are scored per vectorized batch.
BLOCK_BYTES = 128
LANES = 64
# The initial weights are fitted in NEWTON_STEPS iterations, over pages of CONTEXTS_PER_PAGE full contexts.
NEWTON_STEPS = 3
CONTEXTS_PER_PAGE = 2**13
# Target size of a bundle, the text that a task holds in memory at a time.
BUNDLE_BYTES = 4 * 2**20
# Estimated bytes of prose per distinct context. New contexts become rarer as the corpus grows.
BYTES_PER_CONTEXT = 48
# Mixed log-odds are clipped to +- MAX_LOG_ODDS / LOG_ODDS_SCALE.
MAX_LOG_ODDS = 160
CALIBRATION_PRIOR = 200.0
_N_LEVELS = 2 * MAX_LOG_ODDS + 1
_SQUASH = (
    1 / (1 + np.exp(-np.arange(-MAX_LOG_ODDS, MAX_LOG_ODDS + 1) / LOG_ODDS_SCALE))
).astype(np.float32)
_MISS_PROBABILITIES = np.tile(_SQUASH[::-1], N_GATES)
# Byte translation table that lowercases ASCII letters and maps ASCII whitespace to spaces.
_NORMALIZATION_TABLE = (
    bytes(range(256))
    .lower()
    .translate(bytes.maketrans(ASCII_WHITESPACE.encode(), b" " * len(ASCII_WHITESPACE)))
)
# Extract contexts in chunks of this many rows to stay within the CPU cache.
_CHUNK_ROWS = 256
# Bit masks covering a context and its next byte, indexed by context length.
_CONTEXT_MASKS = np.array(
    [256 ** (length + 1) - 1 for length in range(HISTORY_BYTES + 1)], np.uint64
)
# Sorted pairs compress as well at the fastest zstd level as at the default.
_SCRATCH_COMPRESSION_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class MixingParams:
    """Model parameters. There is one predictor per context length in ``orders``, plus one for the word prefix.

    Counts are sharded so that each shard holds roughly ``2**table_bits`` contexts. This only controls
    task size and does not affect scores.
    """

    orders: Sequence[int] = (2, 4)
    table_bits: int = 18
    learning_rate: float = 0.001

    def __post_init__(self) -> None:
        if not all(1 <= order <= HISTORY_BYTES for order in self.orders):
            raise ValueError(f"Orders must lie between 1 and {HISTORY_BYTES}")

    @property
    def masks(self) -> np.ndarray:
        """Bit masks (predictor, gate) that extract a pair from a full context. The word predictor is last."""
        word_orders = np.minimum(np.arange(N_GATES) + 1, HISTORY_BYTES)
        return _CONTEXT_MASKS[np.stack(np.broadcast_arrays(*self.orders, word_orders))]

    def pairs(self, contexts: np.ndarray, n_shards: int) -> DistinctPairs:
        *fixed_masks, word_masks = self.masks
        masks = *(mask[0] for mask in fixed_masks), word_masks.take(
            _gates_from_contexts(contexts)
        )
        return DistinctPairs.of((contexts & mask for mask in masks), n_shards)


def _gates_from_history(history: Sequence[np.ndarray]) -> np.ndarray:
    """Compute each byte's position in its word from the preceding bytes, ordered oldest first."""
    gates = np.zeros(history[0].shape, np.uint8)
    for prev_bytes in history:
        gates += 1
        gates *= (prev_bytes > ord(" ")).view(np.uint8)
    return gates


def _gates_from_contexts(contexts: np.ndarray) -> np.ndarray:
    return _gates_from_history(
        contexts.astype(">u8")
        .view(np.uint8)
        .reshape(-1, HISTORY_BYTES + 1)
        .T[:HISTORY_BYTES]
    )


def _normalize_texts(texts: pa.Array) -> pa.BinaryArray:
    """Lowercase ASCII letters, trim each text and collapse whitespace to single spaces."""
    data, offsets = to_values_and_offsets(texts)
    translated = to_binary_array(
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8), offsets
    )
    data, offsets = to_values_and_offsets(
        pc.ascii_trim(translated.view(pa.string()), " ")
    )
    is_space = data == ord(" ")
    extra_spaces = np.flatnonzero(is_space[:-1] & is_space[1:])
    return to_binary_array(
        np.delete(data, extra_spaces), offsets - np.searchsorted(extra_spaces, offsets)
    )


@dataclass(frozen=True)
class TextBlocks:
    """Texts split into fixed-size blocks.

    Each of ``rows`` holds ``HISTORY_BYTES`` of history followed by a block of ``BLOCK_BYTES``.
    ``filled`` is the number of non-padding bytes in each block.
    """

    rows: np.ndarray
    filled: np.ndarray
    bounds: np.ndarray
    n_bytes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBlocks:
        padding = bytes([END_BYTE] * HISTORY_BYTES), bytes([END_BYTE] * BLOCK_BYTES)
        data, text_offsets = to_values_and_offsets(
            pc.binary_join_element_wise(
                padding[0], _normalize_texts(texts), padding[1], b""
            )
        )
        n_bytes = np.diff(text_offsets) - HISTORY_BYTES - BLOCK_BYTES + 1
        n_blocks = -(-n_bytes // BLOCK_BYTES)
        block_starts = concat_ranges(0, n_blocks) * BLOCK_BYTES
        windows = np.lib.stride_tricks.sliding_window_view(
            data, HISTORY_BYTES + BLOCK_BYTES
        )
        rows = windows[np.repeat(text_offsets[:-1], n_blocks) + block_starts]
        return cls(
            rows,
            np.minimum(np.repeat(n_bytes, n_blocks) - block_starts, BLOCK_BYTES),
            lengths_to_offsets(n_blocks),
            n_bytes,
        )

    def pages(
        self,
        bundle: int,
        text_weights: np.ndarray | int,
        params: MixingParams,
        n_shards: int,
    ) -> pa.Table:
        """Build one page of pair counts per shard, weighting each text by ``text_weights``.

        Counting needs no per-byte index, so rows with the same weight are simply sorted together.
        """
        row_weights = np.repeat(
            np.broadcast_to(text_weights, len(self.n_bytes)), np.diff(self.bounds)
        )
        contexts, weighted_counts = [], []
        for row_weight in np.unique(row_weights).tolist():
            row_indices = np.flatnonzero(row_weights == row_weight)
            row_contexts, _ = _extract_contexts(self.rows[row_indices], params)
            padding = row_contexts[
                np.arange(BLOCK_BYTES) >= self.filled[row_indices, None]
            ]
            for values, weight in (
                (row_contexts.ravel(), row_weight),
                (padding, -row_weight),
            ):
                unique_contexts, counts = count_unique(values)
                contexts.append(unique_contexts)
                weighted_counts.append(counts * weight)
        return params.pairs(np.concatenate(contexts), n_shards).pages(
            bundle, np.concatenate(weighted_counts)
        )


def _extract_contexts(
    rows: np.ndarray, params: MixingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the full context and gate (position in the word) for each row and byte."""
    contexts, gates = (
        np.empty((len(rows), BLOCK_BYTES), dtype) for dtype in (np.uint64, np.uint8)
    )
    windows = np.ndarray(
        contexts.shape, ">u8", rows, strides=(HISTORY_BYTES + BLOCK_BYTES, 1)
    )
    masks = params.masks.max(0)
    for chunk in (
        slice(start, start + _CHUNK_ROWS) for start in range(0, len(rows), _CHUNK_ROWS)
    ):
        gates[chunk] = _gates_from_history(
            [
                rows[chunk, offset : offset + BLOCK_BYTES]
                for offset in range(HISTORY_BYTES)
            ]
        )
        np.bitwise_and(
            masks.take(gates[chunk], mode="wrap"), windows[chunk], out=contexts[chunk]
        )
    return contexts, gates


@dataclass(frozen=True)
class Predictions:
    """Predictor outputs for ``blocks``.

    ``log_odds`` has eight signed bytes per full context and predictor. ``situation`` maps each byte to
    its row in ``log_odds``.
    """

    blocks: TextBlocks
    gates: np.ndarray
    situation: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def of(
        cls,
        blocks: TextBlocks,
        responses: pa.Table,
        params: MixingParams,
        n_shards: int,
    ) -> Predictions:
        contexts, gates = _extract_contexts(blocks.rows, params)
        unique_contexts, codes = numbered(contexts)
        return cls(
            blocks,
            gates,
            codes,
            params.pairs(unique_contexts, n_shards).log_odds(responses).T.copy(),
        )

    def bits(
        self, start: np.ndarray, bit_costs: np.ndarray, learning_rate: float
    ) -> np.ndarray:
        """Return each text's code length, given initial weights ``start``. Texts are batched by length.

        All indices are in range; ``mode="wrap"`` is used because it makes ``take`` twice as fast as bounds checking.
        """
        n_blocks = np.diff(self.blocks.bounds)
        costs = np.empty(self.gates.shape, np.float32)
        longest_first = np.argsort(-n_blocks, kind="stable")
        lane_offsets = np.repeat(np.arange(LANES) * N_GATES, BLOCK_BYTES)
        for batch_start in range(0, len(n_blocks), LANES):
            text_indices = longest_first[batch_start : batch_start + LANES]
            weights = np.tile(start, len(text_indices))
            for block in range(n_blocks[text_indices[0]]):
                text_indices = text_indices[n_blocks[text_indices] > block]
                rows = self.blocks.bounds[text_indices] + block
                inputs = _unpack_log_odds(
                    self.log_odds.take(
                        self.situation.take(rows, 0).ravel(), 0, mode="wrap"
                    )
                )
                gates = self.gates.take(rows, 0).ravel()
                weight_indices = lane_offsets[: len(gates)] + gates
                bins = _mix(inputs, weights.take(weight_indices, 1, mode="wrap"), gates)
                costs[rows] = (
                    bit_costs.take(bins, mode="wrap").sum(0).reshape(-1, BLOCK_BYTES)
                )
                # No need to mask padding: only a text's last block has any, and that update is never used.
                gradient = np.einsum(
                    "pbn,bn->pn", inputs, _MISS_PROBABILITIES.take(bins, mode="wrap")
                )
                weights += (
                    learning_rate
                    / LOG_ODDS_SCALE
                    * _sum_by_group(weight_indices, gradient, weights.shape[1])
                )
        costs[np.arange(BLOCK_BYTES) >= self.blocks.filled[:, None]] = 0
        return np.bincount(
            segment_ids(n_blocks), costs.sum(1, dtype=np.float64), len(n_blocks)
        )


def _unpack_log_odds(packed: np.ndarray) -> np.ndarray:
    """Unpack log-odds of shape (byte, predictor) into floats of shape (predictor, bit, byte)."""
    return (
        packed.view(np.int8)
        .reshape(*packed.shape, 8)
        .transpose(1, 2, 0)
        .astype(np.float32, order="C")
    )


def _mix(inputs: np.ndarray, weights: np.ndarray, gates: np.ndarray) -> np.ndarray:
    """Mix log-odds with ``weights`` (predictor, byte) and return calibration bins (bit, byte).

    Each bin is a flat index over the gate and the quantized mixed log-odds.
    """
    mixed = np.einsum("pbn,pn->bn", inputs, weights)
    np.rint(mixed, out=mixed).clip(-MAX_LOG_ODDS, MAX_LOG_ODDS, out=mixed)
    mixed += gates.astype(np.float32) * _N_LEVELS + MAX_LOG_ODDS
    return mixed.astype(np.int64)


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.stack([np.bincount(groups, row, n_groups) for row in rows])


@dataclass(frozen=True)
class TextBundles:
    """Texts hash-partitioned into bundles by row key, so results do not depend on input partitioning."""

    texts: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, is_training: Column) -> TextBundles:
        texts = select_keyed_texts(docs, is_training.alias("training"))
        return cls(
            texts, texts.agg(F.sum(octet_length("text") + BLOCK_BYTES)).first()[0] or 1
        )

    @property
    def count(self) -> int:
        return math.ceil(self.n_bytes / BUNDLE_BYTES)

    def shards_for(self, params: MixingParams) -> int:
        return math.ceil(self.n_bytes / BYTES_PER_CONTEXT / 2**params.table_bits)

    def pages(self, params: MixingParams, n_shards: int) -> DataFrame:
        """Build one page of pairs per bundle and shard. Only training rows contribute to the counts."""

        def count_pairs(texts: pa.Table) -> pa.Table:
            blocks = TextBlocks.of(texts["text"].combine_chunks())
            return blocks.pages(
                texts["bundle"][0].as_py(),
                texts["training"].to_numpy(),
                params,
                n_shards,
            )

        return self._grouped().applyInArrow(count_pairs, PAGES_SCHEMA)

    def scores(self, responses: DataFrame, model: MixingModel) -> DataFrame:
        """Compute and materialize the result of ``score_with_mixing_model`` from the lookup ``responses``."""
        params = model.params
        n_shards = model.counts.n_shards
        weights = model.weights
        bit_costs = model.bit_costs

        def score_bundle(texts: pa.Table, bundle_responses: pa.Table) -> pa.Table:
            blocks = TextBlocks.of(texts["text"].combine_chunks())
            bits = Predictions.of(blocks, bundle_responses, params, n_shards).bits(
                weights, bit_costs, params.learning_rate
            )
            metrics = {"n_bytes": blocks.n_bytes, "bits": bits}
            return pa.table(
                {name: texts[name] for name in (*ROW_KEY, "copies")} | metrics
            )

        by_bundle = responses.repartition(self.count, "bundle").groupBy("bundle")
        schema = (
            "doc_id bigint, text_key bigint, copies bigint, n_bytes bigint, bits double"
        )
        scored = save_step(
            self._grouped().cogroup(by_bundle).applyInArrow(score_bundle, schema)
        )
        bits = col("bits")
        score_columns = (bits / col("n_bytes")).alias("bits_per_byte"), (
            -bits * math.log10(2)
        ).alias("score")
        exploded = scored.withColumn("copy", explode(sequence(lit(1), "copies")))
        return exploded.select(*ROW_KEY, "n_bytes", *score_columns)

    def _grouped(self) -> GroupedData:
        """Group by bundle, collapsing duplicate rows into one with a ``copies`` count to avoid skew."""
        bundled = self.texts.withColumn(
            "bundle", pmod(xxhash64(*ROW_KEY), lit(self.count))
        )
        grouped = bundled.repartition(self.count, "bundle").groupBy(
            "bundle", *ROW_KEY, "text"
        )
        return grouped.agg(
            F.count("*").alias("copies"), count_if("training").alias("training")
        ).groupBy("bundle")


@dataclass(frozen=True)
class MixingModel:
    """A fitted context-mixing model. ``weights`` has one row per predictor, ``bit_costs`` one row per gate."""

    params: MixingParams
    counts: ContextCounts
    weights: np.ndarray
    bit_costs: np.ndarray

    def bits(self, blocks: TextBlocks) -> np.ndarray:
        """Return code lengths for a few in-memory texts. Use ``score_with_mixing_model`` for a DataFrame."""
        responses = self.counts.answer_locally(
            blocks.pages(0, 0, self.params, self.counts.n_shards)
        )
        predictions = Predictions.of(
            blocks, responses, self.params, self.counts.n_shards
        )
        return predictions.bits(self.weights, self.bit_costs, self.params.learning_rate)


def fit_mixing_model(
    training_docs: DataFrame, params: MixingParams = MixingParams()
) -> MixingModel:
    """Fit the counts, initial mixer weights and calibration map, each on the full ``text`` of every row.

    The weights and map use leave-one-out counts, so each byte is treated like unseen text.
    Duplicate rows each count. The counts are stored as a table in the shared directory. With no training
    rows, every bit costs one bit.
    """
    spark = training_docs.sparkSession
    bundles = TextBundles.of(training_docs, lit(True))
    n_shards = bundles.shards_for(params)
    with default_settings(spark, _SCRATCH_COMPRESSION_CONF), scratch_steps(
        spark
    ) as step:
        return _fit(
            ShardSplits.of(bundles.pages(params, n_shards), step), params, n_shards
        )


def score_with_mixing_model(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Return each row's key, normalized ``n_bytes``, ``bits_per_byte`` and ``score`` (log10 probability).

    Null or blank text is scored as just the end marker. Weight updates are never shared between texts,
    so a score depends only on the text, and null and duplicate ids are preserved. Each text is loaded
    whole by one Python worker, using about 40 times its size in memory. Other columns are ignored, and
    empty input gives empty output. The texts are shuffled to co-locate them with their counts.
    """
    return _score(
        TextBundles.of(docs, lit(False)),
        model.params,
        model.counts.n_shards,
        lambda _: model,
    )


def fit_and_score(
    docs: DataFrame, is_training: Column, params: MixingParams = MixingParams()
) -> DataFrame:
    """Fit on the ``is_training`` rows and score all rows like ``score_with_mixing_model``, saving one pass."""
    bundles = TextBundles.of(docs, is_training)
    n_shards = bundles.shards_for(params)
    return _score(
        bundles, params, n_shards, lambda splits: _fit(splits, params, n_shards)
    )


def _score(
    bundles: TextBundles,
    params: MixingParams,
    n_shards: int,
    get_model: Callable[[ShardSplits], MixingModel],
) -> DataFrame:
    spark = bundles.texts.sparkSession
    with default_settings(spark, _SCRATCH_COMPRESSION_CONF), scratch_steps(
        spark
    ) as step:
        with scratch_steps(spark) as inner_step:
            splits = ShardSplits.of(bundles.pages(params, n_shards), inner_step)
            model = get_model(splits)
            responses = step(model.counts.answer(splits))
        return bundles.scores(responses, model)


def _fit(splits: ShardSplits, params: MixingParams, n_shards: int) -> MixingModel:
    counts = ContextCounts(save_step(splits.summed()), n_shards)
    n_predictors = len(params.masks)
    weights = np.full((n_predictors, N_GATES), 1 / n_predictors, np.float32)

    def compute_gradient_and_hessian(
        inputs: np.ndarray, gates: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        error = _MISS_PROBABILITIES.take(_mix(inputs, weights.take(gates, 1), gates))
        gradient = np.einsum("pbn,bn->pn", inputs, error) * LOG_ODDS_SCALE
        hessian = np.einsum(
            "pbn,qbn->pqn", inputs * (error * (1 - error)), inputs
        ).reshape(-1, len(gates))
        # Round to integers so the sums do not depend on aggregation order.
        return _sum_by_group(
            gates, np.rint(np.concatenate([gradient, hessian])) * frequencies, N_GATES
        )

    def count_bits_by_bin(
        inputs: np.ndarray, gates: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        bins = _mix(inputs, weights.take(gates, 1), gates)
        return np.bincount(bins.ravel(), np.tile(frequencies, 8), N_GATES * _N_LEVELS)

    with scratch_steps(counts.table.sparkSession) as step:
        training_pages = step(_build_training_pages(counts, params, step))
        for _ in range(NEWTON_STEPS):
            sums = _sum_over_pages(
                training_pages,
                compute_gradient_and_hessian,
                (n_predictors + 1, n_predictors, N_GATES),
            ).T
            delta = np.linalg.solve(
                sums[:, :, 1:] + LOG_ODDS_SCALE**2 * np.eye(n_predictors),
                sums[:, :, :1],
            )[:, :, 0].T
            weights = (weights + delta / np.maximum(np.abs(delta).sum(0), 1)).astype(
                np.float32
            )
        bin_counts = (
            _sum_over_pages(training_pages, count_bits_by_bin, (N_GATES, _N_LEVELS))
            + CALIBRATION_PRIOR * _SQUASH
        )
    calibrated_probs = bin_counts / (bin_counts + bin_counts[:, ::-1])
    return MixingModel(
        params, counts, weights, -np.log2(calibrated_probs).astype(np.float32)
    )


def _build_training_pages(
    counts: ContextCounts, params: MixingParams, step: Transform
) -> DataFrame:
    """Build pages with the ``gates``, frequencies (``uses``) and leave-one-out ``log_odds`` of all full contexts.

    A full context is the pair of the highest-order predictor at its gate, so the counts hold each once.
    Each shard therefore acts as a bundle that looks up the full contexts it stores.
    """
    n_shards = counts.n_shards
    n_tasks = math.ceil(counts.n_shards / 2)

    def get_shard_contexts(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        predictor = shard["bundle"][0].as_py() // n_shards
        pairs = unpack_page_values(shard, "pairs", "u8")
        # Fill the bytes outside the predictor's context so they are not mistaken for word separators.
        gates = _gates_from_contexts(pairs | ~params.masks[predictor].max())
        is_full_context = params.masks.argmax(0)[gates] == predictor
        return (
            pairs[is_full_context],
            unpack_page_values(shard, "counts", "i8")[is_full_context],
        )

    def build_queries(shard: pa.Table) -> pa.Table:
        return params.pairs(get_shard_contexts(shard)[0], n_shards).pages(
            shard["bundle"][0].as_py(), 0
        )

    def build_pages(shard: pa.Table, responses: pa.Table) -> pa.Table:
        contexts, frequencies = get_shard_contexts(shard)
        log_odds = params.pairs(contexts, n_shards).log_odds(responses)
        offsets = run_offsets(np.arange(len(frequencies)) // CONTEXTS_PER_PAGE)
        columns = {
            "gates": to_binary_array(_gates_from_contexts(contexts), offsets),
            "uses": to_binary_array(frequencies, offsets),
        }
        return pa.table(
            columns
            | {"log_odds": to_binary_array(log_odds.T.ravel(), offsets * len(log_odds))}
        )

    shards = (
        counts.table.withColumnRenamed("shard", "bundle")
        .repartition(n_tasks, "bundle")
        .groupBy("bundle")
    )
    responses = counts.answer(
        ShardSplits.of(shards.applyInArrow(build_queries, PAGES_SCHEMA), step),
        left_out=1,
    )
    by_shard = step(responses).repartition(n_tasks, "bundle").groupBy("bundle")
    return shards.cogroup(by_shard).applyInArrow(
        build_pages, "gates binary, uses binary, log_odds binary"
    )


def _sum_over_pages(
    training_pages: DataFrame,
    compute_stats: Callable[..., np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``compute_stats(inputs, gates, frequencies)`` over all training pages."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(math.prod(shape))
        for page in (
            pa.table(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        ):
            gates = unpack_page_values(page, "gates", "u1").astype(np.int64)
            frequencies = unpack_page_values(page, "uses", "i8")
            sums += compute_stats(
                _unpack_log_odds(
                    unpack_page_values(page, "log_odds", "i8").reshape(
                        len(frequencies), -1
                    )
                ),
                gates,
                frequencies,
            ).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(sums), "amount": sums[sums != 0]})

    total = np.zeros(shape)
    partial_sums = map_batches(
        training_pages, sum_partition, "cell bigint, amount double"
    )
    for index, amount in (
        partial_sums.groupBy("cell")
        .agg(F.sum(col("amount").cast("decimal(28,0)")))
        .collect()
    ):
        total.flat[index] = amount
    return total
