"""Utilities shared by both token encoders: tokenizer loading, packed token ids and a word-level encoding cache.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, readable with
``np.frombuffer``. ``unpack_ids`` converts such a column to an array column.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from touchline.llm.arrays import to_binary_array, to_values_and_offsets, to_list_array

ID_TYPE = "<u4"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CACHE_BYTES = 32 * 2**20

# Bitmask lookup tables of the splits allowed after and before each byte: 1 between visible ASCII and
# whitespace, 2 between a letter and a period or comma.
_SPLIT_AFTER = bytes(
    (0x20 < byte < 0x7F) + 2 * bytes([byte]).isalpha() for byte in range(256)
)
_SPLIT_BEFORE = bytes((byte in b" \n") + 2 * (byte in b".,") for byte in range(256))
# Pre-tokenizer patterns that never match across these split points.
_WORDWISE_PATTERNS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file as a JSON string. A bare file name is looked up in ``$TOKENIZER_DIR``."""
    folder = "" if os.path.dirname(path) else os.environ.get(TOKENIZER_DIR_ENV_VAR, "")
    return Path(folder, path).read_text(encoding="utf-8")


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from JSON, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def unpack_ids(token_ids: Column | str) -> Column:
    """Convert packed token ids to an array of longs. Null becomes an empty array."""

    @arrow_udf("array<bigint>")
    def unpack(packed_ids: pa.Array) -> pa.Array:
        ids, offsets = to_values_and_offsets(packed_ids, ID_TYPE)
        return to_list_array(ids.astype(np.int64), offsets)

    return unpack(token_ids)


def supports_wordwise_encoding(config: dict) -> bool:
    """Return whether word-by-word encoding, as in ``WordCache``, is known to give the same ids as whole-text encoding."""

    def get_steps(section: str, sequence_key: str) -> list[dict]:
        return (
            config[section].get(sequence_key, [config[section]])
            if config[section]
            else []
        )

    def is_wordwise_splitter(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step.get("use_regex", True)
        keeps_matches = (step.get("behavior"), step.get("invert")) in (
            ("Removed", True),
            ("Isolated", False),
        )
        return keeps_matches and step["pattern"].get("Regex") in _WORDWISE_PATTERNS

    def is_context_independent(token: dict) -> bool:
        is_one_word = len(_split_words(pa.array([token["content"]]))[0]) == 1
        return is_one_word and not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(map(is_wordwise_splitter, pre_tokenizers))
        and all(
            is_wordwise_splitter(step) or step["type"] == "ByteLevel"
            for step in pre_tokenizers
        )
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and all(map(is_context_independent, config["added_tokens"]))
    )


def _split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts losslessly into words with their leading whitespace. Return the words and each text's word offsets."""
    data, text_offsets = to_values_and_offsets(texts)
    after_flags, before_flags = (
        np.frombuffer(data.tobytes().translate(table), np.uint8)
        for table in (_SPLIT_AFTER, _SPLIT_BEFORE)
    )
    is_split = np.ones(len(data) + 1, bool)
    is_split[1:-1] = after_flags[:-1] & before_flags[1:]
    is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return to_binary_array(data, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )


class WordCache:
    """Per-task cache that wraps a text encoder and calls it only for uncached words."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.BinaryArray], max_bytes: int = CACHE_BYTES
    ) -> None:
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        words, word_offsets = _split_words(texts)
        n_cached = len(self._words)
        # Dictionary encoding orders values by first appearance, so cached words keep their indices.
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(self._words[n_cached:].cast(pa.string()))]
        )
        ids, id_offsets = to_values_and_offsets(
            self._ids.take(dict_encoded.indices[n_cached:]), ID_TYPE
        )
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return to_binary_array(ids, id_offsets[word_offsets])
