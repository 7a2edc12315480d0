"""Fit the optimal convex combination of several models' forecasts for the same matches.

A blend's Brier score is ``w' G w``, where ``G`` is the Gram matrix of model errors, averaged over matches.
Spark aggregates all matches into that small matrix in one pass, and the weights are solved from it alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.functions.outcomes import OUTCOMES, select_by_outcome

_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Blend:
    matches: int
    weights: list[float]
    member_briers: list[float]
    brier: float


def fit_blend(matches: DataFrame, forecasts: Column) -> Blend | None:
    """Fit one weight per ensemble member, or return None if there are no matches.

    ``forecasts`` is a flat array of three probabilities per member. The query plan is the same for any
    number of members: each task computes a partial Gram matrix for its partition.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(()), 0
        for batch in batches:
            predicted = (
                batch["forecasts"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), -1, len(OUTCOMES))
            )
            errors = (
                predicted - np.eye(len(OUTCOMES))[batch["happened"].to_numpy(), None]
            )
            total = total + np.tensordot(errors, errors, ([0, 2], [0, 2]))
            count = count + len(batch)
        if count:
            yield pa.record_batch(
                {
                    "cell": range(total.size),
                    "total": total.ravel(),
                    "count": [count] * total.size,
                }
            )

    samples = matches.select(
        forecasts.alias("forecasts"),
        select_by_outcome(col("result"), (0, 1, 2)).alias("happened"),
    )
    partial_sums = samples.mapInArrow(
        compute_partial_gram, "cell bigint, total double, count bigint"
    )
    cells = partial_sums.groupBy("cell").agg(
        F.sum("total").alias("total"), F.sum("count").alias("count")
    )
    cells = cells.toArrow().sort_by("cell")
    if cells.num_rows == 0:
        return None
    count = cells["count"][0].as_py()
    gram = cells["total"].to_numpy().reshape(math.isqrt(cells.num_rows), -1) / count
    weights = minimise_on_simplex(gram)
    return Blend(
        count, weights.tolist(), np.diag(gram).tolist(), float(weights @ gram @ weights)
    )


def minimise_on_simplex(gram: np.ndarray) -> np.ndarray:
    """Return non-negative weights summing to 1 that minimise ``w' G w`` (Wolfe's minimum-norm point, 1976)."""
    weights = np.eye(len(gram))[np.argmin(np.diag(gram))]
    while True:
        gradient = gram @ weights
        support = weights > 0
        support[np.argmin(gradient)] = True
        candidate = _minimise_on_support(gram, weights, support)
        if candidate @ gram @ candidate >= weights @ gradient - _TOLERANCE:
            return weights
        weights = candidate


def _minimise_on_support(
    gram: np.ndarray, weights: np.ndarray, support: np.ndarray
) -> np.ndarray:
    """Step towards the optimal weights on ``support``, removing members whose weight reaches zero."""
    while True:
        size = support.sum()
        kkt_matrix = np.block(
            [
                [gram[np.ix_(support, support)], np.ones((size, 1))],
                [np.ones((1, size)), 0],
            ]
        )
        target = np.zeros_like(weights)
        target[support] = np.linalg.lstsq(
            kkt_matrix, np.eye(size + 1)[size], rcond=None
        )[0][:size]
        negative_indices = np.flatnonzero(target < 0)
        if negative_indices.size == 0:
            return target / target.sum()
        step_sizes = weights[negative_indices] / (
            weights[negative_indices] - target[negative_indices]
        )
        weights = np.maximum(weights + step_sizes.min() * (target - weights), 0)
        support = support & (
            np.arange(len(gram)) != negative_indices[np.argmin(step_sizes)]
        )
