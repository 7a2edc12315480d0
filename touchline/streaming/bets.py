"""Streaming job that processes the change log of tracked bets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from touchline.operators.ledger import (
    STATE_COLUMNS,
    get_latest_bet_states,
    with_live_flag,
)
from touchline.operators.odds import SELECTION
from touchline.session import materialize, run_concurrently
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.tables import to_ddl
from touchline.streaming.runner import run_foreach_batch

_EXPOSURE_TYPES = {
    "bets": "bigint",
    "staked": "decimal(22,2)",
    "payout": "decimal(32,4)",
}
_EXPOSURE_SCHEMA = (
    f"league string, match_id bigint, outcome string, {to_ddl(_EXPOSURE_TYPES)}"
)


def maintain_bet_exposure(
    updates: DataFrame, fixtures: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Incrementally maintain bet exposure per upcoming fixture and outcome.

    For each bet in a micro-batch, subtract the contribution of its previous state and add that of its
    new state. Both tables are read as of before the batch, so retries compute the same deltas and
    are idempotent.
    """
    spark = updates.sparkSession
    updates = updates.select(*STATE_COLUMNS)
    states = KeyedTable(
        spark,
        f"{folder}/bet_states",
        ["bet_id"],
        with_live_flag(updates, fixtures).schema,
    )
    exposure = KeyedTable(spark, f"{folder}/exposure", SELECTION, _EXPOSURE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        old_states = states.rows_of(batch_df, before=batch_id)
        new_states = materialize(
            with_live_flag(
                get_latest_bet_states(
                    old_states.select(*STATE_COLUMNS).unionByName(batch_df)
                ),
                fixtures,
            )
        )
        deltas = materialize(
            _aggregate_exposure(
                _compute_exposure_deltas(old_states, -1).unionByName(
                    _compute_exposure_deltas(new_states, 1)
                )
            )
        )
        totals = _aggregate_exposure(
            exposure.rows_of(deltas, before=batch_id).unionByName(deltas)
        )
        run_concurrently(
            spark,
            lambda: states.upsert(new_states, load=batch_id),
            lambda: exposure.upsert(
                totals.filter(col("bets") > 0), covered=deltas, load=batch_id
            ),
        )

    run_foreach_batch(updates, folder, process_batch, interval)
    return exposure.read()


def _compute_exposure_deltas(states: DataFrame, sign: int) -> DataFrame:
    amounts = (lit(1), col("stake"), col("stake") * col("taken_odds"))
    return states.filter("is_live").select(
        *SELECTION,
        *(
            (sign * amount).alias(name)
            for amount, name in zip(amounts, _EXPOSURE_TYPES)
        ),
    )


def _aggregate_exposure(df: DataFrame) -> DataFrame:
    return df.groupBy(*SELECTION).agg(
        *(
            F.sum(name).cast(sql_type).alias(name)
            for name, sql_type in _EXPOSURE_TYPES.items()
        )
    )
