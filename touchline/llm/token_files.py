"""Binary token files: one concatenated id array, with Elias-Fano encoded document boundaries.

File layout (all little-endian):

    token ids    2 bytes each, or 4 for a vocabulary larger than 65,536; can be memory-mapped directly
    doc ids      8 bytes each, ascending; documents with a null id come first and have no entry
    boundaries   ``EliasFano`` encoding of each document's start offset, followed by the total token count
    footer       byte sizes of the three sections (8 each), bytes per token id (8), and ``MAGIC``

The Parquet table ``index`` lists the files that make up the corpus, ordered by file name.
"""

from __future__ import annotations

import json
import math
import os
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    make_valid_utf8,
    octet_length,
    spark_partition_id,
)
from tokenizers import Tokenizer

from touchline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_values_and_offsets,
    slices_by_weight,
)
from touchline.llm.corpus import ROW_KEY, select_keyed_texts
from touchline.llm.elias_fano import EliasFano
from touchline.llm.tokens import (
    ID_TYPE,
    WordCache,
    supports_wordwise_encoding,
    load_tokenizer,
    read_tokenizer,
)
from touchline.llm.words import split_batches_by_bytes
from touchline.sources.filesystem import FileSystem, escape_glob
from touchline.sources.sinks import write_table
from touchline.sources.task_files import (
    create_file,
    repartition_by_file,
    open_file,
    prepare_folder,
)

MAGIC = b"TOKENEF1"
TEXT_BYTES_PER_FILE = 64 * 2**20
BATCH_BYTES = 4 * 2**20
BATCHES_PER_FILE = 256
DOCUMENTS_PER_READ = 4096
IDS_PER_READ = 2**20
_WORDS_PER_CALL = 256
_FOOTER_FORMAT = "<QQQQ8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


class TokenFile:
    """Random-access reader for the documents in an open token file."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer = file.read_at(_FOOTER_BYTES, max(0, file.size() - _FOOTER_BYTES))
        *section_sizes, id_bytes, magic = struct.unpack(
            _FOOTER_FORMAT, footer.rjust(_FOOTER_BYTES)
        )
        if magic != MAGIC or sum(section_sizes) + _FOOTER_BYTES != file.size():
            raise ValueError("Not a whole token file")
        self._file = file
        self._id_type = np.dtype(f"<u{id_bytes}")
        self.boundaries = EliasFano.from_bytes(
            file.read_at(section_sizes[2], section_sizes[0] + section_sizes[1])
        )
        non_null_ids = pa.array(
            np.frombuffer(file.read_at(section_sizes[1], section_sizes[0]), "<i8")
        )
        self.doc_ids = pa.concat_arrays(
            [
                pa.nulls(self.boundaries.count - 1 - len(non_null_ids), pa.int64()),
                non_null_ids,
            ]
        )

    def read(self, start: int, stop: int) -> tuple[np.ndarray, pa.BinaryArray]:
        """Return the start offsets and packed token ids of the documents at indices ``start`` to ``stop`` (exclusive)."""
        offsets = self.boundaries.take(np.arange(start, stop + 1))
        start_byte, end_byte = (
            int(offset) * self._id_type.itemsize for offset in offsets[[0, -1]]
        )
        ids = np.frombuffer(
            self._file.read_at(end_byte - start_byte, start_byte), self._id_type
        )
        return offsets[:-1], to_binary_array(ids.astype(ID_TYPE), offsets - offsets[0])

    def pieces(self) -> Iterator[tuple[int, int]]:
        """Yield document index ranges that cover the file, each small enough for a single read."""
        for start in range(0, len(self.doc_ids), DOCUMENTS_PER_READ):
            offsets = self.boundaries.take(
                np.arange(start, min(start + DOCUMENTS_PER_READ, len(self.doc_ids)) + 1)
            )
            for chunk in slices_by_weight(np.diff(offsets), IDS_PER_READ):
                yield start + chunk.start, start + chunk.stop


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> DataFrame:
    """Tokenize all texts, append ``end_id`` to each, write them in ``doc_id`` order and return the index.

    A null or empty text is encoded as just ``end_id``. Every row is written, with null ids first and ties
    broken by text hash. Other columns are ignored, and empty input produces an empty index. The
    index is committed last, so orphaned files from failed tasks or earlier runs are never read.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    max_token_id = max(end_id, *load_tokenizer(tokenizer_json).get_vocab().values())
    id_type = np.dtype("<u2" if max_token_id < 2**16 else ID_TYPE)
    folder, run_id = prepare_folder(spark, folder), uuid.uuid4().hex[:8]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, file_counter = None, count()
        for first_batch in (
            remaining_batches := split_batches_by_bytes(batches, max_bytes=BATCH_BYTES)
        ):
            encode = encode or _build_encoder(tokenizer_json)
            name = f"tokens-{TaskContext.get().partitionId():08d}-{next(file_counter):05d}-{run_id}.bin"
            file_batches = chain(
                [first_batch], islice(remaining_batches, BATCHES_PER_FILE - 1)
            )
            encoded_batches = (
                (batch["doc_id"], encode(batch["text"])) for batch in file_batches
            )
            n_docs, n_tokens = _write_file(
                f"{folder}/{name}", encoded_batches, id_type, end_id
            )
            yield pa.record_batch(
                {"file": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    texts = select_keyed_texts(docs, spark_partition_id().alias("origin"))
    text_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(text_bytes / text_bytes_per_file),
    )
    sorted_texts = texts.repartitionByRange(
        n_partitions, *ROW_KEY, "origin"
    ).sortWithinPartitions(*ROW_KEY)
    sorted_texts = sorted_texts.select("doc_id", make_valid_utf8("text").alias("text"))
    return write_table(
        sorted_texts.mapInArrow(
            write_partition, "file string, n_docs bigint, n_tokens bigint"
        ),
        f"{folder}/index",
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``."""
    folder = FileSystem(spark, folder).qualified(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as file:
                token_file = TokenFile(file)
                for start, stop in token_file.pieces():
                    offsets, ids = token_file.read(start, stop)
                    columns = [
                        token_file.doc_ids[start:stop],
                        entry["start"] + offsets,
                        ids,
                    ]
                    yield pa.record_batch(columns, ["doc_id", "start", "token_ids"])

    index = spark.read.parquet(escape_glob(f"{folder}/index"))
    # The index has one small row per file, so this unpartitioned running sum is cheap even for a large corpus.
    files = index.select(
        "file",
        (F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")).alias(
            "start"
        ),
    )
    documents = repartition_by_file(files).mapInArrow(
        read_partition, "doc_id bigint, start bigint, token_ids binary"
    )
    return documents.select(
        "doc_id",
        "start",
        expr("length(token_ids) div 4").alias("n_tokens"),
        "token_ids",
    )


def _write_file(
    path: str,
    encoded_batches: Iterator[tuple[pa.Array, pa.BinaryArray]],
    id_type: np.dtype,
    end_id: int,
) -> tuple[int, int]:
    """Stream batches of doc ids and token ids into one file and return its document and token counts."""
    doc_ids, lengths = [], []
    with create_file(path) as file:
        for batch_doc_ids, packed_ids in encoded_batches:
            ids, offsets = to_values_and_offsets(packed_ids, ID_TYPE)
            file.write(np.insert(ids.astype(id_type), offsets[1:], end_id).tobytes())
            doc_ids.append(batch_doc_ids.drop_null().to_numpy().astype("<i8"))
            lengths.append(np.diff(offsets) + 1)
        offsets = lengths_to_offsets(np.concatenate(lengths))
        doc_id_bytes = np.concatenate(doc_ids).tobytes()
        boundary_bytes = EliasFano.encode(offsets).to_bytes()
        footer = struct.pack(
            _FOOTER_FORMAT,
            offsets[-1] * id_type.itemsize,
            len(doc_id_bytes),
            len(boundary_bytes),
            id_type.itemsize,
            MAGIC,
        )
        file.write(doc_id_bytes + boundary_bytes + footer)
    return len(offsets) - 1, int(offsets[-1])


def _build_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.BinaryArray]:
    """Build a ``tokenizers`` encoder, wrapped in a word cache if its tokens reproduce the input bytes exactly."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = load_tokenizer(tokenizer_json)
    config = json.loads(tokenizer_json)
    model = config["model"]
    has_affix_or_unk = (
        model.get("end_of_word_suffix")
        or model.get("continuing_subword_prefix")
        or model.get("unk_token")
    )
    if (
        has_affix_or_unk
        or config["normalizer"]
        or not supports_wordwise_encoding(config)
        or config["pre_tokenizer"]["type"] != "ByteLevel"
    ):
        return partial(_encode_texts, tokenizer)
    byte_length_by_id = {
        token_id: len(token)
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    byte_length_by_id |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    token_bytes = np.array(
        [
            byte_length_by_id.get(token_id, 0)
            for token_id in range(max(byte_length_by_id) + 1)
        ]
    )
    return WordCache(partial(_encode_words, tokenizer, token_bytes))


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.BinaryArray:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
    ]
    return to_binary_array(
        np.fromiter(chain.from_iterable(ids), ID_TYPE),
        lengths_to_offsets(list(map(len, ids))),
    )


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> pa.BinaryArray:
    """Encode like ``_encode_texts``, but batch many words per call and recover word boundaries from token byte lengths."""
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    encode = partial(
        tokenizer.encode_batch_fast, is_pretokenized=True, add_special_tokens=False
    )
    chunks = (
        word_list[start : start + _WORDS_PER_CALL]
        for start in range(0, len(word_list), _WORDS_PER_CALL)
    )
    ids = np.fromiter(
        chain.from_iterable(encode([chunk])[0].ids for chunk in chunks), ID_TYPE
    )
    token_offsets = lengths_to_offsets(token_bytes[ids])
    word_offsets = to_values_and_offsets(words)[1]
    if token_offsets[-1] != word_offsets[-1]:
        return _encode_texts(tokenizer, words)
    return to_binary_array(ids, np.searchsorted(token_offsets, word_offsets))
