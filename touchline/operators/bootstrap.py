"""Confidence intervals for a backtest's return on investment."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile, when, xxhash64

from touchline.functions.numeric import safe_divide
from touchline.operators.backtest import MONEY_DECIMALS, RULE_LEAGUE_KEY
from touchline.operators.batches import iter_keyed_rows
from touchline.session import materialize

MIN_BOOTSTRAP_MATCHES = 30
_DRAWS_PER_BLOCK = 1 << 17


def bootstrap_roi(
    bets: DataFrame, replicates: int = 2000, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Compute ROI per rule and league, with a confidence interval from match-level resampling.

    Uses the Poisson bootstrap: each match gets a Poisson(1) weight in each replicate.
    Weights are independent, so each task aggregates its own partition and only per-replicate totals
    are shuffled. Draws are seeded by a hash of the match, so retries and reruns are deterministic.
    """
    matches = bets.groupBy(*RULE_LEAGUE_KEY, "match_id").agg(
        F.count("*").alias("bets"), F.sum("profit").alias("profit")
    )
    matches = materialize(matches)
    totals = matches.groupBy(*RULE_LEAGUE_KEY).agg(
        F.sum("bets").alias("bets"),
        F.count("*").alias("matches"),
        (F.round(F.sum("profit"), MONEY_DECIMALS) / F.sum("bets")).alias("roi"),
    )
    # Range partitioning splits large leagues but keeps a small one in a single task, which emits its totals once.
    partial_sums = (
        matches.repartitionByRange(*RULE_LEAGUE_KEY, "match_id")
        .sortWithinPartitions(*RULE_LEAGUE_KEY)
        .select(
            *RULE_LEAGUE_KEY,
            xxhash64("league", "match_id", lit(seed)).alias("ticket"),
            "bets",
            "profit",
        )
        .mapInArrow(
            lambda batches: _resample(batches, replicates),
            "bet_rule string, league string, replicate long, bets double, profit double",
        )
    )
    tail = (1 - confidence) / 2
    intervals = (
        partial_sums.groupBy(*RULE_LEAGUE_KEY, "replicate")
        .agg(safe_divide(F.sum("profit"), F.sum("bets")).alias("roi"))
        .groupBy(*RULE_LEAGUE_KEY)
        .agg(percentile("roi", [tail, 1 - tail]).alias("interval"))
    )
    interval = when(col("matches") >= MIN_BOOTSTRAP_MATCHES, col("interval"))
    return totals.join(intervals, list(RULE_LEAGUE_KEY)).select(
        *totals.columns, interval[0].alias("roi_low"), interval[1].alias("roi_high")
    )


def _resample(
    batches: Iterator[pa.RecordBatch], replicates: int
) -> Iterator[pa.RecordBatch]:
    block_size = max(1, _DRAWS_PER_BLOCK // replicates)
    for key, rows in groupby(
        iter_keyed_rows(batches, RULE_LEAGUE_KEY, ("ticket", "bets", "profit")),
        itemgetter(0),
    ):
        totals = np.zeros((2, replicates))
        while block := list(islice(rows, block_size)):
            _, seeds, bets, profits = zip(*block)
            totals += np.array([bets, profits]) @ _poisson_draws(
                np.array(seeds, dtype=np.int64), replicates
            )
        key_arrays = [pa.repeat(value, replicates) for value in key]
        yield pa.record_batch(
            [*key_arrays, np.arange(replicates), *totals],
            names=[*RULE_LEAGUE_KEY, "replicate", "bets", "profit"],
        )


def _poisson_draws(seeds: np.ndarray, replicates: int) -> np.ndarray:
    """Draw a Poisson(1) count per seed and replicate, using one SplitMix64 stream per seed."""
    increments = np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = seeds.view(np.uint64)[:, None] + increments
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted((cdf * 2.0**64).astype(np.uint64), bits).astype(float)
