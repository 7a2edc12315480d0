"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from touchline.session import default_settings, materialize
from touchline.sources.keyed_table import KeyedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Without watermarks, state grows unbounded. RocksDB keeps it on disk instead of the heap.
# These defaults are skipped if the session already configures a state store provider.
_STATE_STORE_CONFIG = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


def run_foreach_batch(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch of new or updated rows and its batch ID.

    The callback must be idempotent because a batch may be replayed.
    """
    _run_query(
        stream,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
        interval,
    )


def upsert_stream(
    stream: DataFrame,
    folder: str,
    table_name: str,
    keys: Sequence[str],
    interval: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into ``table_name`` and return the table's contents."""
    table = KeyedTable(
        stream.sparkSession, f"{folder}/{table_name}", keys, stream.schema
    )
    # Materialize so the batch executes and commits its state even when the upsert is skipped.
    run_foreach_batch(
        stream,
        folder,
        lambda batch_df, batch_id: table.upsert(materialize(batch_df), load=batch_id),
        interval,
    )
    return table.read()


def _run_query(
    stream: DataFrame, writer: DataStreamWriter, folder: str, interval: str | None
) -> None:
    """Process all available data and stop, or keep running if a trigger ``interval`` (e.g. "1 minute") is set."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    spark = stream.sparkSession
    # A query copies the session config at startup, so the defaults are only needed until then.
    with _QUERY_START_LOCK:
        has_configured_provider = (
            spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None
        )
        with default_settings(
            spark, {} if has_configured_provider else _STATE_STORE_CONFIG
        ):
            query = (
                writer.option("checkpointLocation", f"{folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )
    try:
        query.awaitTermination()
    finally:
        query.stop()
