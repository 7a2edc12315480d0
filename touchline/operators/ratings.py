"""Season-aware Elo ratings, computed independently for each league.

A league within the size limit streams through a single task (``replay``); a larger one is replayed
per pool (``pooled_replay``). Both paths produce the same results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, when

from touchline.functions.elo import DEFAULT_ELO, EloParams
from touchline.operators.matches import KICKOFF_ORDER, LEAGUE_TEAM, SEASON_ORDER, TEAMS
from touchline.operators.ordered import rank_descending
from touchline.operators.pooled_replay import PooledReplay
from touchline.operators.replay import (
    to_replay_steps,
    from_replay_steps,
    rate_steps,
    score_steps,
    vectorize_params,
    snapshot_steps,
)
from touchline.operators.skew import group_limit, skew_aware_join, split_by_size

SNAPSHOT_COLUMNS = ("league", "season", "team", "rating", "appearances")
SNAPSHOT_SCHEMA = (
    "league string, season string, team string, rating double, appearances bigint"
)
RANKING_DECIMALS = 6

# Splitting a pool costs extra passes, and a replay streams matches instead of holding them in memory,
# so a pool's season is only split once it exceeds this multiple of the usual group limit.
_STREAMING_ALLOWANCE = 10


def _plan_replay(
    matches: DataFrame,
    start: DataFrame | None,
    order: Sequence[str],
    max_group_size: int | None = None,
) -> tuple[DataFrame, PooledReplay | None]:
    """Return the steps for leagues that each fit in one task, and a ``PooledReplay`` for any larger ones."""
    small, large = split_by_size(
        to_replay_steps(matches, start), ["league"], at_most=max_group_size
    )
    block_size = _STREAMING_ALLOWANCE * group_limit(matches.sparkSession)
    return small, (
        None
        if large is None
        else PooledReplay(*from_replay_steps(large), order, block_size)
    )


def _select_result_columns(matches: DataFrame, order: Sequence[str]) -> DataFrame:
    return matches.select(
        *dict.fromkeys(["league", "season", *order, *TEAMS, "result"])
    )


def with_elo_ratings(
    matches: DataFrame,
    params: EloParams = DEFAULT_ELO,
    order: Sequence[str] = SEASON_ORDER,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add ``match_no`` and the pre-match ratings ``home_elo`` and ``away_elo``.

    All columns of ``matches`` are carried through the replay, so prune unneeded ones first. Passing
    ``max_group_size``, a known upper bound on matches per league, can skip the size check.
    """
    steps, pooled_replay = _plan_replay(matches, None, order, max_group_size)
    rated = rate_steps(steps, ["league"], order, params)
    return (
        rated
        if pooled_replay is None
        else rated.unionByName(pooled_replay.run(params).rated)
    )


def compute_season_end_ratings(
    matches: DataFrame,
    params: EloParams = DEFAULT_ELO,
    order: Sequence[str] = SEASON_ORDER,
    start: DataFrame | None = None,
) -> DataFrame:
    """Compute every known team's rating at the end of each league season, including idle teams.

    ``start`` (``league``, ``team``, ``rating``) is the state at the end of an earlier season.
    """
    steps, pooled_replay = _plan_replay(
        _select_result_columns(matches, order), start, order
    )
    snapshots = snapshot_steps(steps, ["league"], order, params)
    return (
        snapshots
        if pooled_replay is None
        else snapshots.unionByName(pooled_replay.run(params).snapshots)
    )


def get_latest_ratings(snapshots: DataFrame) -> DataFrame:
    """Aggregate season-end snapshots into each team's latest ``rating`` and total ``appearances``.

    ``last_season`` is the latest season the team played in; ``league_season`` is its league's latest season.
    """
    return snapshots.groupBy(*LEAGUE_TEAM).agg(
        max_by("rating", "season").alias("rating"),
        F.sum("appearances").alias("appearances"),
        F.max(when(col("appearances") > 0, col("season"))).alias("last_season"),
        F.max("season").alias("league_season"),
    )


def final_ratings(matches: DataFrame, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Compute each team's rating and league rank after its league's last match."""
    ratings = get_latest_ratings(compute_season_end_ratings(matches, params)).drop(
        "league_season"
    )
    rounded = ratings.withColumn("level", F.round("rating", RANKING_DECIMALS))
    return rank_descending(rounded, ["league"], ["level"], "rating_rank").drop("level")


def warm_start_ratings(
    matches: DataFrame, start: DataFrame, params: EloParams = DEFAULT_ELO
) -> DataFrame:
    """Replay from ``start`` and return each team's ``start_rating``, final ``rating`` and ``appearances``."""
    initial_snapshot = start.withColumns(
        {"season": lit(""), "first_rating": col("rating"), "appearances": lit(0)}
    )
    snapshots = compute_season_end_ratings(matches, params, start=start).unionByName(
        initial_snapshot
    )
    return snapshots.groupBy(*LEAGUE_TEAM).agg(
        min_by("first_rating", "season").alias("start_rating"),
        max_by("rating", "season").alias("rating"),
        F.sum("appearances").alias("appearances"),
    )


def resume_ratings(
    saved_snapshots: DataFrame, matches: DataFrame, params: EloParams = DEFAULT_ELO
) -> DataFrame:
    """Incrementally compute snapshots for the seasons after each league's latest saved snapshot."""
    latest_seasons = saved_snapshots.groupBy("league").agg(
        F.max("season").alias("reached")
    )
    start = skew_aware_join(saved_snapshots, latest_seasons, ["league"]).filter(
        col("season") == col("reached")
    )
    pending_matches = skew_aware_join(
        _select_result_columns(matches, SEASON_ORDER),
        latest_seasons,
        ["league"],
        "left",
    ).filter(col("reached").isNull() | (col("season") > col("reached")))
    return compute_season_end_ratings(
        pending_matches, params, start=start.select(*LEAGUE_TEAM, "rating")
    ).select(*SNAPSHOT_COLUMNS)


def replay_changed_seasons(
    saved_snapshots: DataFrame,
    matches: DataFrame,
    changed_seasons: DataFrame,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Recompute snapshots from each league's earliest changed season, resuming from the preceding snapshot."""
    earliest_changes = changed_seasons.groupBy("league").agg(
        F.min("season").alias("since")
    )
    is_stale = col("season") >= col("since")
    valid_snapshots = (
        skew_aware_join(saved_snapshots, earliest_changes, ["league"])
        .filter(~is_stale)
        .drop("since")
    )
    return resume_ratings(
        valid_snapshots,
        skew_aware_join(matches, earliest_changes, ["league"]).filter(is_stale),
        params,
    )


def compare_ratings(
    old: DataFrame, new: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Full outer join two ratings tables; ``moved`` flags changed, added or removed teams."""
    joined = old.select(*LEAGUE_TEAM, col("rating").alias("old_rating")).join(
        new.select(*LEAGUE_TEAM, col("rating").alias("new_rating")),
        list(LEAGUE_TEAM),
        "full",
    )
    return joined.withColumn(
        "moved",
        coalesce(F.abs(col("new_rating") - col("old_rating")) > tolerance, lit(True)),
    )


def score_candidates(
    usable_matches: DataFrame, candidates: Sequence[EloParams]
) -> DataFrame:
    """Return ``matches`` and ``brier`` per league and candidate index from one vectorized replay in kickoff order."""
    params = vectorize_params(candidates)
    steps, pooled_replay = _plan_replay(
        _select_result_columns(usable_matches, KICKOFF_ORDER), None, KICKOFF_ORDER
    )
    errors = score_steps(steps, ["league"], KICKOFF_ORDER, params)
    if pooled_replay is not None:
        errors = errors.unionByName(pooled_replay.score(params))
    return errors.groupBy("league", "candidate").agg(
        F.sum("matches").alias("matches"),
        (F.sum("squared_error") / F.sum("matches")).alias("brier"),
    )
