"""Hash-based change detection on input groups, for incrementally updating derived tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from touchline.session import materialize
from touchline.sources.keyed_table import KeyedTable


@contextmanager
def changed_groups(
    rows: DataFrame, keys: Sequence[str], path: str, settings: object = None
) -> Iterator[DataFrame]:
    """Yield the ``keys`` of added, deleted or modified groups; ``was_known`` flags those with a stored digest.

    One digest per group, computed from its rows and ``settings``, is stored at ``path``. Digests are
    committed only if the block succeeds, so the next run picks up any interrupted work.
    """
    digest = F.sum(xxhash64(lit(repr(settings)), *rows.columns).cast("decimal(20,0)"))
    current_df = rows.groupBy(*keys).agg(digest.alias("digest"))
    digest_table = KeyedTable(rows.sparkSession, path, keys, current_df.schema)
    joined_df = current_df.join(
        digest_table.read().withColumnRenamed("digest", "earlier"), list(keys), "full"
    )
    changed_df = materialize(
        joined_df.filter(~col("digest").eqNullSafe(col("earlier")))
    )
    yield changed_df.select(*keys, col("earlier").isNotNull().alias("was_known"))
    digest_table.upsert(
        changed_df.filter(col("digest").isNotNull()), covered=changed_df
    )
