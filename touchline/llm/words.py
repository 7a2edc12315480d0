"""Size-limited Arrow batches and vectorised word tokenisation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from touchline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_values_and_offsets,
    to_list_array,
    concat_ranges,
    slices_by_weight,
)

BATCH_BYTES = 2 * 2**20

# Alphabets are lookup tables that flag which bytes belong to a word. Non-ASCII bytes always do.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
LETTERS = bytes(byte > 0x7F or bytes([byte]).isalpha() for byte in range(256))
LETTERS_AND_DIGITS = bytes(
    byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)
)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``column`` plus one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slices_by_weight(sizes, max_bytes)
        )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened in order. Text ``i`` spans ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.BinaryArray
    bounds: np.ndarray
    byte_starts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NOT_SPACE, lower: bool = False
    ) -> Words:
        """Tokenise by splitting at every byte outside ``alphabet``. ``lower`` affects only A to Z."""
        data, text_offsets = to_values_and_offsets(texts)
        raw = data.tobytes().lower() if lower else data.tobytes()
        in_word = np.frombuffer(raw.translate(alphabet), bool)
        is_boundary = np.ones(len(raw) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        inclusive_ends = np.flatnonzero(is_boundary[1:] & in_word)
        values = to_binary_array(
            np.frombuffer(raw, np.uint8)[in_word],
            lengths_to_offsets(inclusive_ends - starts + 1),
        )
        return cls(values, np.searchsorted(starts, text_offsets), starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains the word at each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            encoded.indices.to_numpy()
        ]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every window of ``width`` words that lies within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Join the words in each span with single spaces."""
        return pc.binary_join(
            to_list_array(
                self.values.take(concat_ranges(starts, lengths)),
                lengths_to_offsets(lengths),
            ),
            b" ",
        )
