"""Estimate each team's final league position by Monte Carlo simulation of the remaining fixtures."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from touchline.functions.outcomes import DRAW_POINTS, WIN_POINTS, probability_columns
from touchline.operators.matches import LEAGUE_SEASON, unpivot_team_sides
from touchline.operators.skew import group_limit, skew_aware_join, split_by_size
from touchline.session import materialize

# Keeps the standard error of an estimated probability at or below 0.0045.
TRIALS = 12_500
TEAM_SEASON = (*LEAGUE_SEASON, "team")
_MAX_CELLS_PER_BATCH = 2**20
# Number of point totals (one per team and trial) per ranking block and per task, respectively.
_BLOCK_TOTALS, _TASK_TOTALS = 2**21, 2**23
# Every row is simulated in every trial, so the usual per-task row limit is divided by this factor.
_WORK_PER_ROW = 100
# A prime modulus small enough for the product of two residues to fit in a long.
_PRIME = 2**31 - 1
_SEED_COLUMNS = [f"seed_{n}" for n in range(4)]
_RANK_TOTALS_SCHEMA = (
    "league string, season string, team string, firsts double, places double"
)


def season_outlook(
    priced_fixtures: DataFrame, usable_matches: DataFrame, trials: int = TRIALS
) -> DataFrame:
    """Return each team's current points and projected finish for every league season with remaining fixtures.

    ``expected_points`` is exact. ``p_first`` (split between teams tied for first) and ``mean_place`` are
    averaged over the trials. Negative probabilities are clipped to 0. Each random sample depends only on the
    match id and trial number, whether the season is simulated in one task or across many.
    """
    fixtures = priced_fixtures.where(col("home_team") != col("away_team"))
    p_home, p_draw, p_away = (greatest(p, lit(0.0)) for p in probability_columns())
    # A uniform sample from [0, 1) is a home win below home_cut and an away win at or above away_cut.
    thresholds = {
        "home_cut": p_home / (p_home + p_draw + p_away),
        "away_cut": (p_home + p_draw) / (p_home + p_draw + p_away),
    }
    teams = posexplode(array("away_team", "home_team")).alias("is_home", "team")
    remaining = materialize(
        fixtures.withColumns(thresholds).select(
            *LEAGUE_SEASON, "match_id", *thresholds, teams
        )
    )
    played = skew_aware_join(
        unpivot_team_sides(usable_matches),
        remaining.select(*LEAGUE_SEASON).distinct(),
        LEAGUE_SEASON,
        "semi",
    )
    simulation_input = remaining.unionByName(
        played.groupBy(*TEAM_SEASON).agg(F.sum("points").alias("points")), True
    )
    rows_per_task = max(1, group_limit(usable_matches.sparkSession) // _WORK_PER_ROW)
    small, large = split_by_size(
        simulation_input.fillna(0, ["points"]), LEAGUE_SEASON, rows_per_task
    )

    def simulate_season(season_pdf: pd.DataFrame) -> pd.DataFrame:
        return _simulate_in_task(season_pdf, trials)

    # Set the partition count explicitly: Spark would size tasks by their small input, not their compute cost.
    partitioned = _with_seeds(small).repartition(
        _get_num_partitions(small, small.count() / rows_per_task), *LEAGUE_SEASON
    )
    rank_totals = partitioned.groupBy(*LEAGUE_SEASON).applyInPandas(
        simulate_season, _RANK_TOTALS_SCHEMA
    )
    if large is not None:
        rank_totals = rank_totals.unionByName(
            _simulate_in_blocks(_with_seeds(large), trials, rows_per_task)
        )
        small = small.unionByName(large)
    rank_estimates = rank_totals.select(
        *TEAM_SEASON,
        (col("firsts") / trials).alias("p_first"),
        (col("places") / trials).alias("mean_place"),
    )
    p_win = when(col("is_home") == 1, col("home_cut")).otherwise(1 - col("away_cut"))
    expected_match_points = WIN_POINTS * p_win + DRAW_POINTS * (
        col("away_cut") - col("home_cut")
    )
    point_totals = small.groupBy(*TEAM_SEASON).agg(
        F.sum("points").alias("points"),
        count("match_id").alias("remaining"),
        F.sum(coalesce(expected_match_points, "points")).alias("expected_points"),
    )
    return point_totals.join(rank_estimates, list(TEAM_SEASON))


def _get_num_partitions(df: DataFrame, min_partitions: float) -> int:
    return max(
        math.ceil(min_partitions), df.sparkSession.sparkContext.defaultParallelism
    )


def _simulate_in_task(season_pdf: pd.DataFrame, trials: int) -> pd.DataFrame:
    season_pdf = season_pdf.sort_values("team", ignore_index=True)
    teams = _extract_teams(season_pdf)
    return _aggregate_ranks(teams, _simulate_points(season_pdf, teams, range(trials)))


def _extract_teams(pdf: pd.DataFrame) -> pd.DataFrame:
    """Return the distinct teams, indexed by the offset of their first row. The input must be sorted by team."""
    return pdf[list(TEAM_SEASON)].drop_duplicates()


def _simulate_points(
    pdf: pd.DataFrame, teams: pd.DataFrame, trials: range
) -> Iterator[np.ndarray]:
    """Yield simulated point totals for the given rows as one (trial, team) array per batch of trials."""
    seeds = np.ascontiguousarray(pdf[_SEED_COLUMNS].to_numpy().T)
    is_home, home_cut, away_cut, points = (
        pdf[["is_home", "home_cut", "away_cut", "points"]].to_numpy().T
    )
    batch_size = max(1, _MAX_CELLS_PER_BATCH // len(pdf))
    for batch_start in trials[::batch_size]:
        samples = _draw_uniform(
            seeds,
            np.arange(batch_start + 1, min(batch_start + batch_size, trials.stop) + 1)[
                :, None
            ],
        )
        is_win = np.where(is_home == 1, samples < home_cut, samples >= away_cut)
        is_draw = (samples >= home_cut) & (samples < away_cut)
        yield np.add.reduceat(
            points + WIN_POINTS * is_win + DRAW_POINTS * is_draw,
            teams.index.to_numpy(),
            1,
        )


def _aggregate_ranks(
    teams: pd.DataFrame, point_batches: Iterable[np.ndarray]
) -> pd.DataFrame:
    """Sum each team's first-place shares (``firsts``) and ranks (``places``) over the trials.

    Each batch must contain the final points of all teams.
    """
    first_place_totals = np.zeros(len(teams))
    rank_totals = np.zeros(len(teams))
    for final_points in point_batches:
        ranks = (
            pd.DataFrame(final_points)
            .rank(axis=1, method="min", ascending=False)
            .to_numpy()
        )
        first_place_totals += ((ranks == 1) / (ranks == 1).sum(1, keepdims=True)).sum(0)
        rank_totals += ranks.sum(0)
    return teams.assign(firsts=first_place_totals, places=rank_totals)


def _with_seeds(df: DataFrame) -> DataFrame:
    seeds = {
        name: pmod(xxhash64("match_id", lit(name)), lit(_PRIME))
        for name in _SEED_COLUMNS
    }
    return df.withColumns(seeds).drop("match_id")


def _draw_uniform(seeds: np.ndarray, trial_numbers: np.ndarray) -> np.ndarray:
    """Sample from [0, 1) using a per-match cubic hash of the trial number. Trials are 4-wise independent."""
    hash_value = 0
    for seed in seeds:
        hash_value = (hash_value * trial_numbers + seed) % _PRIME
    return hash_value / _PRIME


def _simulate_in_blocks(df: DataFrame, trials: int, rows_per_task: int) -> DataFrame:
    """Simulate all trials for each range partition of rows, then rank all teams within each block of trials.

    Only team point totals, packed by block, are shuffled between the stages. More teams mean fewer trials per block.
    """
    season_sizes = df.groupBy(*LEAGUE_SEASON).agg(
        count("*").alias("rows"), count_distinct("team").alias("teams")
    )
    n_rows, n_teams, max_teams = season_sizes.agg(
        F.sum("rows"), F.sum("teams"), F.max("teams")
    ).first()
    trials_per_block = max(1, _BLOCK_TOTALS // max_teams)

    def simulate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            teams = _extract_teams(batch)
            for block_start in range(0, trials, trials_per_block):
                totals = np.vstack(
                    [
                        *_simulate_points(
                            batch,
                            teams,
                            range(
                                block_start, min(block_start + trials_per_block, trials)
                            ),
                        )
                    ]
                )
                yield teams.assign(
                    block=block_start,
                    totals=[
                        team_totals.tobytes()
                        for team_totals in totals.T.astype(np.uint32)
                    ],
                )

    def rank_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("team", ignore_index=True)
        teams = _extract_teams(block)
        partial_totals = np.frombuffer(b"".join(block["totals"]), np.uint32).reshape(
            len(block), -1
        )
        return _aggregate_ranks(
            teams,
            [np.add.reduceat(partial_totals, teams.index.to_numpy(), 0, np.int64).T],
        )

    # The seed acts as a salt, so a team with many rows can also be split across partitions.
    partitioned = df.repartitionByRange(
        _get_num_partitions(df, n_rows / rows_per_task), *TEAM_SEASON, _SEED_COLUMNS[0]
    )
    simulated = partitioned.sortWithinPartitions(*TEAM_SEASON).mapInPandas(
        simulate_partition,
        "league string, season string, team string, block bigint, totals binary",
    )
    blocks = simulated.repartition(
        _get_num_partitions(df, n_teams * trials / _TASK_TOTALS),
        *LEAGUE_SEASON,
        "block",
    )
    ranked = blocks.groupBy(*LEAGUE_SEASON, "block").applyInPandas(
        rank_block, _RANK_TOTALS_SCHEMA
    )
    return ranked.groupBy(*TEAM_SEASON).agg(
        *(F.sum(name).alias(name) for name in ("firsts", "places"))
    )
