"""Change point detection for a league's scoring and result rates, using an exact penalised search.

Matches are first aggregated by calendar month, so series length is bounded by the number of months
regardless of how many matches a league has. Each league is processed in a single task.
"""

from __future__ import annotations

import math
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEASURES = ("goals", "home_win", "draw")
PENALTY = 2.0
TIE_TOLERANCE = 1e-9
_SEGMENTS_SCHEMA = (
    "league string, measure string, segment_no int, first_month string, last_month string, "
    "matches bigint, mean_value double"
)


def detect_trend_breaks(matches: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Split the monthly series of each league and measure into constant-mean segments, in chronological order.

    Minimises each match's squared deviation from its segment mean, summed over all matches, plus
    ``penalty * variance * log(number of months)`` per change point. Months without matches are skipped.
    """
    result = col("result")
    values = (
        col("home_goals") + col("away_goals"),
        (result == "H").cast("int"),
        (result == "D").cast("int"),
    )
    monthly_totals = matches.groupBy(
        "league", col("kickoff_ts").cast("string").substr(1, 7).alias("month")
    ).agg(
        count("*").alias("matches"),
        *(F.sum(value).alias(name) for name, value in zip(MEASURES, values)),
        *(
            F.sum(value * value.cast("decimal(18,0)")).alias(f"{name}_squared")
            for name, value in zip(MEASURES, values)
        ),
    )
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENTS_SCHEMA))

    def segment_league(league_totals: pa.Table) -> pa.Table:
        series = league_totals.sort_by("month").to_pydict()
        segments = []
        months = series["month"]
        counts = series["matches"]
        for name in MEASURES:
            n, sums = sum(counts), series[name]
            variance = (
                n * sum(map(int, series[f"{name}_squared"])) - sum(sums) ** 2
            ) / n**2
            change_points = find_change_points(
                counts, sums, penalty * variance * math.log(len(counts))
            )
            for segment_no, (start, end) in enumerate(
                pairwise([0, *change_points, len(counts)]), 1
            ):
                n_matches = sum(counts[start:end])
                fields = (
                    name,
                    segment_no,
                    months[start],
                    months[end - 1],
                    n_matches,
                    sum(sums[start:end]) / n_matches,
                )
                segments.append(dict(zip(schema.names, (series["league"][0], *fields))))
        return pa.Table.from_pylist(segments, schema)

    return monthly_totals.groupBy("league").applyInArrow(
        segment_league, _SEGMENTS_SCHEMA
    )


def find_change_points(counts: list[int], sums: list[int], penalty: float) -> list[int]:
    """Return the indices where new segments start, given each period's observation count and sum.

    Uses optimal partitioning from Jackson et al., "An Algorithm for Optimal Partitioning of Data on an
    Interval" (2005). Segmentations within ``TIE_TOLERANCE`` of the minimum cost are treated as tied. Ties
    are broken by fewest change points, then by earliest change points.
    """
    length = len(counts)
    n = sum(counts)
    total = sum(sums)
    cum_n = np.array([0, *accumulate(counts)], float)
    # Centre on the overall mean so that costs stay small enough to detect ties in floating point.
    cum_sum = np.array(
        [
            0,
            *(
                (s * n - c * total) / n
                for s, c in zip(accumulate(sums), accumulate(counts))
            ),
        ]
    )
    min_cost = np.zeros(length + 1)

    def compute_costs(start: int) -> np.ndarray:
        """Return the minimum cost of the series from ``start`` for each possible end of its first segment."""
        ends = slice(start + 1, None)
        return (
            penalty
            - (cum_sum[ends] - cum_sum[start]) ** 2 / (cum_n[ends] - cum_n[start])
            + min_cost[ends]
        )

    def find_ties(start: int) -> list[tuple[int, float]]:
        end_gaps = compute_costs(start) - min_cost[start]
        return [
            (start + 1 + offset, end_gaps[offset])
            for offset in np.flatnonzero(end_gaps <= TIE_TOLERANCE).tolist()
        ]

    # gaps[start][k] is the smallest optimality gap (cost above the minimum) using k segments from start.
    gaps: list[dict[int, float]] = [{} for _ in range(length)] + [{0: 0.0}]
    for start in reversed(range(length)):
        min_cost[start] = compute_costs(start).min()
        candidates = [
            (k + 1, gap + suffix_gap)
            for end, gap in find_ties(start)
            for k, suffix_gap in gaps[end].items()
        ]
        for k, total_gap in sorted(candidates):
            if total_gap <= TIE_TOLERANCE and total_gap < min(
                gaps[start].values(), default=math.inf
            ):
                gaps[start][k] = total_gap

    starts, slack = [0], TIE_TOLERANCE
    for n_remaining in range(min(gaps[0]) - 1, 0, -1):
        end, gap = next(
            (e, g)
            for e, g in find_ties(starts[-1])
            if g + gaps[e].get(n_remaining, math.inf) <= slack
        )
        starts.append(end)
        slack = max(slack - gap, gaps[end][n_remaining])
    return starts[1:]
