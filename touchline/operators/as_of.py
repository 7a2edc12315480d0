"""As-of joins: enrich each row with log values for its key, looking backward or forward from its timestamp."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    lit,
    struct,
    when,
    xxhash64,
)

from touchline.operators.ordered import build_ordered_groups
from touchline.operators.skew import group_limit


def as_of_join(
    df: DataFrame,
    log: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sums: Sequence[str] | Mapping[str, Column] = (),
    maxima: Sequence[str] = (),
    nearest: Sequence[str] = (),
    inclusive: bool = True,
    forward: bool = False,
    tolerance: timedelta | float | None = None,
    at_most: int | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Join each row of ``df`` to aggregates of the ``log`` entries with the same ``keys`` up to its ``time_col``.

    With ``forward``, later entries match instead of earlier ones. Entries with an equal timestamp match only
    if ``inclusive``. Every row of ``df`` is returned exactly once. Null keys and timestamps never match.

    Log columns in ``sums`` are summed (0 if nothing matches), and those in ``maxima`` return their maximum.
    Those in ``nearest`` come from the entry closest in time, or are null if it is more than ``tolerance``
    away. Timestamp ties are broken by the ``nearest`` columns: a backward join picks the greatest entry and
    a forward join the least. ``sums`` may also map names to expressions over the log's other columns. These are
    evaluated after the shuffle, so many sums can be derived from one narrow shuffled column.

    Both inputs are unioned and scanned with running aggregates per key, avoiding a pairwise join.
    The cost is therefore that of a sort, and a key too large for one task is split into time ranges.
    ``at_most``, a known upper bound on the combined rows per key, can skip the group size check.
    ``n_rows``, the known total row count of both inputs, keeps the amount sorted per task bounded.
    """
    if tolerance is not None and (sums or maxima):
        raise ValueError(
            "A tolerance applies to the nearest entry only, not to sums or maxima"
        )
    join_cols = struct(*keys).alias("_key"), col(time_col).alias("_time")
    entry_cols = [struct(time_col, *nearest).alias("_entry")] if nearest else []
    if isinstance(sums, Mapping):
        sum_exprs = sums
        value_cols = log.drop(*keys, time_col).columns
    else:
        sum_exprs = {name: col(name) for name in sums}
        value_cols = [*sums, *maxima]
    log_entries = log.dropna(subset=[*keys, time_col]).select(
        *join_cols, *value_cols, *entry_cols
    )
    left_rows = df.select(*join_cols, struct("*").alias("_row"))
    is_left_row = col("_row").isNotNull()
    # Order is irrelevant among same-side rows with equal timestamps. A hash salt lets a hot timestamp be split.
    salt = (
        F.hash("*")
        if at_most is None or at_most > group_limit(df.sparkSession)
        else lit(0)
    )
    merged = log_entries.unionByName(left_rows, allowMissingColumns=True).withColumns(
        {"_key_no": xxhash64("_key"), "_turn": is_left_row == inclusive, "_lot": salt}
    )
    time_order = desc_nulls_first("_time") if forward else asc_nulls_first("_time")
    groups = build_ordered_groups(
        merged, ["_key_no", "_key"], [time_order, "_turn", "_lot"], at_most
    ).bounded(n_rows)
    max_exprs = {name: col(name) for name in maxima}
    nearest_exprs = {"_entry": col("_entry")} if nearest else {}
    scanned = (
        groups.running(sum_exprs, max_exprs, minima=nearest_exprs)
        if forward
        else groups.running(sum_exprs, max_exprs | nearest_exprs)
    )

    nearest_entry = col("_entry")
    if tolerance is not None:
        nearest_entry = when(
            F.abs(nearest_entry[time_col] - col("_time")) <= lit(tolerance),
            nearest_entry,
        )
    joined = scanned.rows().filter(is_left_row)
    return joined.select(
        "_row.*", *sums, *maxima, *(nearest_entry[name].alias(name) for name in nearest)
    )
