"""Exact Elo replay for leagues that are too large for a single task.

Within a season, a league splits into pools (divisions) that never play each other. Pools are coupled
only through the league mean, which does not depend on how ratings evolve: rating updates are
zero-sum, except that a team playing itself loses an amount determined by the result.
Each season's opening ratings are therefore computed with DataFrame operations (regress to the mean,
seed new teams), and all of its pools are then replayed in parallel.

An oversized pool is split into consecutive blocks. These are also replayed in parallel, iterating
until each block's entry ratings converge to the closing ratings of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    transform,
    when,
    zip_with,
)

from touchline.functions.elo import EloParams, rating_delta
from touchline.functions.outcomes import home_score
from touchline.operators.matches import (
    LEAGUE_SEASON,
    LEAGUE_TEAM,
    TEAMS,
    filter_season,
    match_order,
)
from touchline.operators.pools import assign_team_pools
from touchline.operators.rating_lists import (
    get_first_appearances,
    apply_season_regression,
    seed_unrated_teams,
)
from touchline.operators.replay import (
    to_replay_steps,
    rate_steps,
    score_steps,
    snapshot_steps,
)
from touchline.operators.skew import broadcast_if_small, skew_aware_join
from touchline.session import save_step, scratch_steps

_BLOCK_KEY = ("league", "pool", "block")
_LEAGUE_POSITION_COLUMN = "place_in_league"
_AFTER_BOTH_SIDES = 2
_CONVERGENCE_TOLERANCE = 1e-11


class ReplayResult(NamedTuple):
    rated: DataFrame
    snapshots: DataFrame


class PooledReplay:
    """Splits matches once into blocks of at most ``limit`` rows, for replay with any Elo parameters."""

    def __init__(
        self, matches: DataFrame, start: DataFrame, order: Sequence[str], limit: int
    ) -> None:
        self._start = start
        self._matches = save_step(cut_into_blocks(matches, order, limit))
        max_block_by_season = self._matches.groupBy("season").agg(F.max("block"))
        self._last_blocks = dict(sorted(max_block_by_season.collect()))

    def run(self, params: EloParams) -> ReplayResult:
        """Return the same rated matches and season-end snapshots as the single-task replay."""
        empty_steps = to_replay_steps(self._matches.limit(0))
        rated = [_rate_blocks(empty_steps, params)]
        snapshots = [_compute_closing_ratings(empty_steps, params)]
        for steps, closing in self._seasons(
            self._start, params, _compute_opening_ratings
        ):
            rated.append(_rate_blocks(steps, _disable_regression(params)))
            snapshots.append(closing)
        return ReplayResult(
            reduce(DataFrame.unionByName, rated),
            reduce(DataFrame.unionByName, snapshots),
        )

    def score(self, candidates: EloParams) -> DataFrame:
        """Return ``score_steps`` rows for all candidates from one replay, using an array of ratings per team.

        Starting ratings are ignored, and no team may play itself.
        """
        start = self._start.limit(0).withColumn("rating", array("rating"))
        seasons = self._seasons(start, candidates, _compute_opening_ratings_vectorized)
        scores = (
            score_steps(
                steps,
                _BLOCK_KEY,
                [_LEAGUE_POSITION_COLUMN],
                _disable_regression(candidates),
            )
            for steps, _ in seasons
        )
        return reduce(DataFrame.unionByName, scores)

    def _seasons(
        self,
        ratings: DataFrame,
        params: EloParams,
        compute_opening: Callable[[DataFrame, DataFrame, EloParams], DataFrame],
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield each season's replay steps, with exact entry ratings per block, and its closing snapshot."""
        for season, last_block in self._last_blocks.items():
            matches = filter_season(self._matches, season)
            leagues = matches.select("league").distinct()
            opening = save_step(
                compute_opening(
                    skew_aware_join(ratings, leagues, ["league"], "semi"),
                    matches,
                    params,
                )
            )
            steps = to_replay_steps(
                matches,
                _compute_block_entry_ratings(
                    matches, opening, _disable_regression(params), last_block
                ),
            )
            closing = save_step(
                _with_idle_teams(
                    _compute_closing_ratings(steps, _disable_regression(params)),
                    opening,
                    season,
                )
            )
            yield steps, closing
            inactive_league_ratings = skew_aware_join(
                ratings, leagues, ["league"], "anti"
            )
            ratings = save_step(
                inactive_league_ratings.unionByName(closing.select(*ratings.columns))
            )


def _disable_regression(params: EloParams) -> EloParams:
    return replace(params, regression=0.0)


def cut_into_blocks(matches: DataFrame, order: Sequence[str], limit: int) -> DataFrame:
    """Add each match's sequence number in its league, per-season ``pool`` and ``block`` (0 in a small pool)."""
    numbered = match_order(matches, order).withColumnRenamed(
        "match_no", _LEAGUE_POSITION_COLUMN
    )
    home_team_pools = save_step(
        assign_team_pools(matches, LEAGUE_SEASON)
    ).withColumnRenamed("team", "home_team")
    pooled = skew_aware_join(numbered, home_team_pools, [*LEAGUE_SEASON, "home_team"])
    with_pool_size = skew_aware_join(
        pooled, pooled.groupBy(*LEAGUE_SEASON, "pool").count(), [*LEAGUE_SEASON, "pool"]
    )
    block = when(
        col("count") > limit, floor(col(_LEAGUE_POSITION_COLUMN) / limit)
    ).otherwise(0)
    return with_pool_size.withColumn("block", block).drop("count")


def _compute_opening_ratings(
    ratings: DataFrame, matches: DataFrame, params: EloParams
) -> DataFrame:
    """Compute the opening rating of every existing or new team for the season in ``matches``."""
    regressed = apply_season_regression(ratings, params).select(
        *LEAGUE_TEAM, col("regressed_rating").alias("rating")
    )
    self_match_drifts = matches.filter(col("home_team") == col("away_team")).select(
        "league",
        struct(
            col(_LEAGUE_POSITION_COLUMN).alias("position"),
            lit(_AFTER_BOTH_SIDES).alias("turn"),
        ).alias("arrival"),
        (-rating_delta(0.0, 0.0, home_score(col("result")), params)).alias("drift"),
    )
    new_team_ratings = seed_unrated_teams(
        regressed,
        get_first_appearances(matches, _LEAGUE_POSITION_COLUMN),
        params,
        self_match_drifts,
    )
    return regressed.unionByName(new_team_ratings.select(*regressed.columns))


def _compute_opening_ratings_vectorized(
    ratings: DataFrame, matches: DataFrame, candidates: EloParams
) -> DataFrame:
    """Vectorized ``_compute_opening_ratings``. Zero-sum updates keep the league mean at the initial rating."""
    initial = lit(candidates.initial_rating.tolist())
    regression = lit(candidates.regression.tolist())
    regressed = transform(
        "rating", lambda rating, i: rating - regression[i] * (rating - initial[i])
    )
    active_teams = matches.select(
        "league", explode(array(*TEAMS)).alias("team")
    ).distinct()
    return ratings.join(active_teams, list(LEAGUE_TEAM), "full").withColumn(
        "rating", coalesce(regressed, initial)
    )


def _compute_block_entry_ratings(
    matches: DataFrame, opening: DataFrame, params: EloParams, last_block: int
) -> DataFrame:
    """Compute each team's entry rating for every block it plays in, using fixed-point iteration.

    Entry ratings are initialized to the opening ratings. Each iteration replays the blocks whose entry ratings
    changed and propagates each closing rating to the team's next block. At least one more block converges per
    iteration. Since the effect of old results decays, it often takes far fewer iterations than there are blocks.
    """
    block_teams = matches.select(
        *_BLOCK_KEY, explode(array(*TEAMS)).alias("team")
    ).distinct()
    previous_block = lag("block").over(
        Window.partitionBy(*LEAGUE_TEAM).orderBy("block")
    )
    entries = block_teams.withColumn("previous", previous_block).join(
        opening, list(LEAGUE_TEAM)
    )
    if last_block == 0:
        return entries.drop("previous")
    pending_blocks = (
        entries.selectExpr("league", "pool", "previous AS block").dropna().distinct()
    )
    old, new = (
        col(name) if np.ndim(params.k_factor) else array(name)
        for name in ("rating", "handed_on")
    )
    has_changed = (
        array_max(zip_with(old, new, lambda x, y: F.abs(x - y)))
        > _CONVERGENCE_TOLERANCE
    )
    with scratch_steps(matches.sparkSession) as checkpoint:
        while not pending_blocks.isEmpty():
            steps = skew_aware_join(
                to_replay_steps(matches, entries),
                broadcast_if_small(pending_blocks),
                _BLOCK_KEY,
                "semi",
            )
            closing = snapshot_steps(
                steps, _BLOCK_KEY, [_LEAGUE_POSITION_COLUMN], params
            )
            propagated_ratings = closing.selectExpr(
                *LEAGUE_TEAM, "block AS previous", "rating AS handed_on"
            )
            entries = checkpoint(
                entries.join(propagated_ratings, [*LEAGUE_TEAM, "previous"], "left")
            )
            pending_blocks = entries.filter(has_changed).select(*_BLOCK_KEY).distinct()
            entries = entries.withColumn(
                "rating", coalesce("handed_on", "rating")
            ).drop("handed_on")
        return save_step(entries.drop("previous"))


def _rate_blocks(steps: DataFrame, params: EloParams) -> DataFrame:
    rated = rate_steps(steps, _BLOCK_KEY, [_LEAGUE_POSITION_COLUMN], params)
    return rated.withColumn("match_no", col(_LEAGUE_POSITION_COLUMN)).drop(
        _LEAGUE_POSITION_COLUMN, "pool", "block"
    )


def _compute_closing_ratings(steps: DataFrame, params: EloParams) -> DataFrame:
    """Compute the season-end snapshot for the teams that played."""
    return (
        snapshot_steps(steps, _BLOCK_KEY, [_LEAGUE_POSITION_COLUMN], params)
        .groupBy(*LEAGUE_SEASON, "team")
        .agg(
            min_by("first_rating", "block").alias("first_rating"),
            max_by("rating", "block").alias("rating"),
            F.sum("appearances").alias("appearances"),
        )
    )


def _with_idle_teams(closing: DataFrame, opening: DataFrame, season: str) -> DataFrame:
    all_teams = opening.withColumnRenamed("rating", "first_rating").withColumn(
        "season", lit(season)
    )
    joined = all_teams.join(
        closing.select(*LEAGUE_TEAM, "rating", "appearances"), list(LEAGUE_TEAM), "left"
    )
    return joined.withColumn("rating", coalesce("rating", "first_rating")).fillna(
        0, ["appearances"]
    )
