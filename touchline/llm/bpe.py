"""Byte-pair encoding and decoding with contiguous rank arrays.

Each word is stored as an array of subword parts and an array of merge ranks for adjacent pairs.
Each step merges the lowest-ranked pair and recomputes the ranks on either side, until no mergeable
pair remains. Words of equal length are stacked into a matrix so that each step is vectorized.
Normalization and pre-tokenization follow the rules in the tokenizer file.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from touchline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_values_and_offsets,
    to_list_array,
    slices_by_weight,
)
from touchline.llm.corpus import select_keyed_texts
from touchline.llm.tokens import (
    ID_TYPE,
    WordCache,
    supports_wordwise_encoding,
    load_tokenizer,
    read_tokenizer,
)
from touchline.llm.words import split_batches_by_bytes
from touchline.llm.workers import map_batches

# Scanning for the minimum rank is quadratic in word length, so longer words use a heap.
SHORT_WORD_LENGTH = 96
NO_RANK = np.iinfo(np.int32).max
_NO_PART = -1
# Merging uses about 100 times the input size in memory.
_CHUNK_BYTES = 2**18
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping: visible bytes map to themselves, others to code points from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(256)
    ]


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules for a vocabulary. A merge's rank is its index in ``pairs``, keyed by ``left << 32 | right``."""

    pairs: pd.Index
    merged: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self.pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(indices < 0, NO_RANK, indices).astype(np.int32).reshape(left.shape)
        )

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to each word ``symbols[offsets[i]:offsets[i + 1]]`` and return the token ids and offsets."""
        token_ids = symbols.copy()
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_short = lengths <= SHORT_WORD_LENGTH
        self._merge_short(token_ids, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            token_ids[start : start + length] = self._merge_long(
                token_ids[start : start + length].tolist()
            )
        is_token = token_ids != _NO_PART
        return token_ids[is_token], lengths_to_offsets(is_token)[offsets]

    def _merge_short(
        self, token_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place, longest words first. Words shrink by one per step and join the batch of that length."""
        max_length = lengths.max(initial=1)
        active_starts = starts[:0]
        parts = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length - 1), np.int32)
        for width in range(max_length, 1, -1):
            new_starts = starts[lengths == width]
            if len(new_starts):
                indices = new_starts[:, None] + np.arange(width)
                new_parts = token_ids[indices]
                token_ids[indices] = _NO_PART
                active_starts = np.concatenate([active_starts, new_starts])
                parts = np.concatenate([parts, new_parts])
                ranks = np.concatenate(
                    [ranks, self.ranks(new_parts[:, :-1], new_parts[:, 1:])]
                )
            done = ranks.min(1) == NO_RANK
            token_ids[active_starts[done, None] + np.arange(width)] = parts[done]
            active_starts, (parts, ranks) = active_starts[
                ~done
            ], self._delete_best_boundary(parts[~done], ranks[~done])
        token_ids[active_starts] = parts[:, 0]

    def _delete_best_boundary(
        self, parts: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_words, n_boundaries = ranks.shape
        word_idx = np.arange(n_words)
        best_idx = ranks.argmin(1)
        merged_ids = self.merged[ranks[word_idx, best_idx]]
        prefix_mask = np.arange(n_boundaries) < best_idx[:, None]
        parts = np.where(prefix_mask, parts[:, :-1], parts[:, 1:])
        parts[word_idx, best_idx] = merged_ids
        ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for neighbor_idx in (best_idx - 1, best_idx):
            in_bounds = (neighbor_idx >= 0) & (neighbor_idx < n_boundaries - 1)
            row = word_idx[in_bounds]
            boundary = neighbor_idx[in_bounds]
            ranks[row, boundary] = self.ranks(
                parts[row, boundary], parts[row, boundary + 1]
            )
        return parts, ranks

    def _merge_long(self, parts: list[int]) -> list[int]:
        """Merge in the same order as ``_merge_short``, using a heap and linked list. Removed parts become ``_NO_PART``."""
        n_parts = len(parts)
        prev_idx = list(range(-1, n_parts))
        next_idx = list(range(1, n_parts + 1))
        ranks = [
            *self.ranks(np.array(parts[:-1]), np.array(parts[1:])).tolist(),
            NO_RANK,
        ]
        heap = sorted(
            (rank, left) for left, rank in enumerate(ranks) if rank != NO_RANK
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if ranks[left] != rank:
                continue
            right = next_idx[left]
            parts[left], parts[right] = int(self.merged[rank]), _NO_PART
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            ranks[left] = ranks[right] = NO_RANK
            for idx in (prev_idx[left], left):
                if idx >= 0 and next_idx[idx] < n_parts:
                    pair = parts[idx] << 32 | parts[next_idx[idx]]
                    ranks[idx] = (
                        self.pairs.get_loc(pair) if pair in self.pairs else NO_RANK
                    )
                    if ranks[idx] != NO_RANK:
                        heapq.heappush(heap, (ranks[idx], idx))
        return parts


class BytePairEncoder:
    """Encoder equivalent to the byte-level BPE tokenizer in ``config``. Does not add special tokens."""

    def __init__(self, config: dict) -> None:
        model = config["model"]
        added_tokens = config["added_tokens"]
        has_match_flags = any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        has_normalized_tokens = config["normalizer"] and any(
            token["normalized"] for token in added_tokens
        )
        if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError("The tokenizer must be a byte-level BPE")
        if (
            has_match_flags
            or has_normalized_tokens
            or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        ):
            raise ValueError(
                f"Added tokens must match literally, and {_UNSUPPORTED_OPTIONS} must be unset"
            )
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._table = MergeTable(
            pd.Index(
                [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
                dtype=np.int64,
            ),
            np.array([vocabulary[left + right] for left, right in merges], np.int32),
        )
        self._inner_ids, self._final_ids = (
            np.array(
                [
                    vocabulary.get(chr(code) + token_suffix, _NO_PART)
                    for code in range(512)
                ],
                np.int32,
            )
            for token_suffix in ("", suffix)
        )
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model = {**model, "vocab": {}, "merges": []}
        self._rules = load_tokenizer(
            json.dumps({**config, "model": empty_model, "added_tokens": []})
        )

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as packed token ids."""
        chunks = slices_by_weight(
            np.diff(to_values_and_offsets(texts)[1]), _CHUNK_BYTES
        )
        return pa.chunked_array(
            [self._encode(texts[chunk]) for chunk in chunks], pa.binary()
        ).combine_chunks()

    def _encode(self, texts: pa.Array) -> pa.BinaryArray:
        pretokens = list(self._split(texts.to_numpy(zero_copy_only=False)))
        symbols, word_offsets = self._symbols(list(chain.from_iterable(pretokens)))
        ids, id_offsets = self._table.merge(symbols, word_offsets)
        return to_binary_array(
            ids.astype(ID_TYPE),
            id_offsets[lengths_to_offsets(list(map(len, pretokens)))],
        )

    def _split(self, texts: np.ndarray) -> Iterator[list[str | int]]:
        """Normalize and pre-tokenize each text into words in the byte alphabet, interleaved with added token ids."""
        normalize = (
            self._rules.normalizer.normalize_str
            if self._rules.normalizer is not None
            else str
        )
        pre_tokenize = self._rules.pre_tokenizer.pre_tokenize_str
        for text in texts:
            pretokens: list[str | int] = []
            for idx, segment in enumerate(self._added_pattern.split(text)):
                pretokens += (
                    [self._added[segment]]
                    if idx % 2
                    else [word for word, _ in pre_tokenize(normalize(segment))]
                )
            yield pretokens

    def _symbols(self, pretokens: list[str | int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbol ids (one per byte or added token) and the word offsets."""
        added_ids = {
            idx: pretoken
            for idx, pretoken in enumerate(pretokens)
            if isinstance(pretoken, int)
        }
        words = (
            ["?" if isinstance(pretoken, int) else pretoken for pretoken in pretokens]
            if added_ids
            else pretokens
        )
        codes = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        offsets = lengths_to_offsets(list(map(len, words)))
        symbols = self._inner_ids[codes]
        symbols[offsets[1:] - 1] = self._final_ids[codes[offsets[1:] - 1]]
        symbols[offsets[list(added_ids)]] = list(added_ids.values())
        in_vocabulary = symbols != _NO_PART
        return symbols[in_vocabulary], lengths_to_offsets(in_vocabulary)[offsets]


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each document in full, returning ``doc_id``, ``n_tokens`` and packed ``token_ids``. Does not shuffle.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded
    independently, so null and duplicate ids pass through. Pairs of equal rank merge leftmost first. Each
    document must fit in one Python worker's memory. Other columns are ignored, and empty input gives empty output.
    """
    config = json.loads(read_tokenizer(tokenizer_path))
    encoder = BytePairEncoder(config)
    use_word_cache = supports_wordwise_encoding(config)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = WordCache(encoder) if use_word_cache else encoder
        for batch in split_batches_by_bytes(batches):
            ids = tokenize(batch["text"])
            n_tokens = np.diff(to_values_and_offsets(ids, ID_TYPE)[1])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "token_ids": ids}
            )

    texts = select_keyed_texts(docs).select(
        "doc_id", make_valid_utf8("text").alias("text")
    )
    return map_batches(
        texts, encode, "doc_id bigint, n_tokens bigint, token_ids binary"
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` text column.

    A byte-level decoder restores the bytes. If the tokenizer has no decoder, tokens are joined with spaces.
    Null decodes to an empty string, and out-of-vocabulary ids are skipped.
    """
    config = json.loads(read_tokenizer(tokenizer_path))
    decode_table = _build_decode_table(config)
    separator = b"" if config["decoder"] else b" "

    @arrow_udf("binary")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches_by_bytes(
            (pa.record_batch({"ids": column}) for column in columns), "ids"
        ):
            ids, offsets = to_values_and_offsets(batch["ids"], ID_TYPE)
            tokens = decode_table.take(np.minimum(ids, len(decode_table) - 1))
            if tokens.null_count:
                tokens, offsets = (
                    tokens.drop_null(),
                    lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
                )
            yield pc.binary_join(to_list_array(tokens, offsets), separator)

    return encoded.withColumn(
        "decoded", make_valid_utf8(decode("token_ids").cast("string"))
    )


def _build_decode_table(config: dict) -> pa.BinaryArray:
    """Build a lookup table from token id to bytes, with a trailing null for out-of-range ids."""
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError("The tokenizer must have a byte-level decoder or none")
    char_to_byte = (
        {character: byte for byte, character in enumerate(_byte_alphabet())}
        if config["decoder"]
        else {}
    )
    vocabulary = config["model"]["vocab"] | {
        token["content"]: token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {
        token_id: (
            bytes(map(char_to_byte.get, token))
            if set(token) <= char_to_byte.keys()
            else token.encode()
        )
        for token, token_id in vocabulary.items()
    }
    return pa.array(
        [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
        pa.binary(),
    )
