"""Conversions between Arrow batches and Python rows, for the few steps that run Python on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 10_000
BYTES_PER_BATCH = 2 * 2**20


def values(batch: pa.RecordBatch, column: str) -> list:
    """Convert a column to a Python list, with numeric nulls as NaN. Much faster than ``to_pylist``."""
    return batch.column(column).to_numpy(zero_copy_only=False).tolist()


def iter_keyed_rows(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], columns: Sequence[str]
) -> Iterator[tuple]:
    """Yield ``(key, *columns)`` tuples, holding one batch in memory at a time."""
    for batch in batches:
        row_keys = zip(*(values(batch, name) for name in keys))
        yield from zip(row_keys, *(values(batch, name) for name in columns))


def to_batches(rows: Iterator[tuple], names: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Convert tuples of strings, integers and floats to Arrow record batches."""
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)], names=list(names)
        )


def flat_map(
    df: DataFrame, func: Callable[..., Iterator[dict]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's columns as keyword arguments and flatten the results.

    An output batch is flushed when its row count or the size of its binary values reaches the limit.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in chain.from_iterable(
            func(**record) for batch in batches for record in batch.to_pylist()
        ):
            buffer.append(row)
            buffer_bytes += sum(map(_binary_bytes, row.values()))
            if buffer_bytes >= BYTES_PER_BATCH or len(buffer) >= ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _binary_bytes(value: object) -> int:
    if isinstance(value, list) and value and isinstance(value[0], bytes):
        return sum(map(len, value)) + len(value)
    return len(value) if isinstance(value, bytes) else 0
