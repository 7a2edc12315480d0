"""Apply Elo updates sequentially over sorted partitions.

Each match depends on ratings produced by earlier matches, a recurrence that window functions cannot express.
Spark partitions and sorts the steps; each task streams through them, keeping one rating per team in memory.
A step is either a match or an entry (a row with a null season) that sets a team's starting rating.
Callers are responsible for defining independent groups and checking their size; see ``ratings``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import astuple
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from touchline.functions.elo import (
    RATING_SCALE,
    EloParams,
    expected_score,
    newcomer_rating,
    rating_delta,
    regress_to_mean,
)
from touchline.functions.outcomes import HOME_SCORES, home_score
from touchline.operators.batches import ROWS_PER_BATCH, iter_keyed_rows, to_batches

_STEP_COLUMNS = ("season", "home_team", "away_team", "score", "entry_rating")


class RatingState:
    """The current ratings of one group of teams. Ratings are arrays when the parameters are vectorized."""

    def __init__(self, params: EloParams) -> None:
        self.params = params
        self.ratings: dict[str, float] = {}
        self.first_ratings: dict[str, float] = {}
        self._season: str | None = None
        self._surplus = 0.0

    def mean(self) -> float:
        return self.params.initial_rating + self._surplus / max(len(self.ratings), 1)

    def enter(self, team: str, rating: float) -> float:
        self.ratings[team] = self.first_ratings[team] = rating
        self._surplus = self._surplus + (rating - self.params.initial_rating)
        return rating

    def play(
        self, season: str, home_team: str, away_team: str, score: float
    ) -> tuple[float, float]:
        """Apply one match result and return the pre-match home and away ratings."""
        if season != self._season:
            self._season, mean = season, self.mean()
            self.ratings = {
                team: regress_to_mean(rating, mean, self.params)
                for team, rating in self.ratings.items()
            }
        home_elo = self._rating_of(home_team)
        away_elo = self._rating_of(away_team)
        try:
            delta = rating_delta(home_elo, away_elo, score, self.params)
        except OverflowError:
            delta = self.params.k_factor * score
        self.ratings[home_team] = home_elo + delta
        self.ratings[away_team] = away_elo - delta
        if home_team == away_team:
            # The away update overwrites the home update, so this is the only kind of match that changes the mean.
            self._surplus = self._surplus - delta
        return home_elo, away_elo

    def _rating_of(self, team: str) -> float:
        rating = self.ratings.get(team)
        return (
            self.enter(team, newcomer_rating(self.mean(), self.params))
            if rating is None
            else rating
        )


def to_replay_steps(matches: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Union the matches with one entry step per row of ``start`` (group columns, ``team`` and ``rating``)."""
    if start is None:
        return matches.withColumn("entry_rating", lit(None).cast("double"))
    entries = start.withColumnsRenamed({"team": "home_team", "rating": "entry_rating"})
    return matches.unionByName(entries, allowMissingColumns=True)


def from_replay_steps(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split steps into matches and starting ratings. This is the inverse of ``to_replay_steps``."""
    is_entry = col("season").isNull()
    start = steps.filter(is_entry).selectExpr(
        "league", "home_team AS team", "entry_rating AS rating"
    )
    return steps.filter(~is_entry).drop("entry_rating"), start


def _partition_and_sort(
    steps: DataFrame, group_keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Repartition by group and sort each group with entries first, followed by its matches in order."""
    return (
        steps.repartition(*group_keys)
        .sortWithinPartitions(*group_keys, *order)
        .withColumn("score", home_score(col("result")))
    )


def rate_steps(
    steps: DataFrame, group_keys: Sequence[str], order: Sequence[str], params: EloParams
) -> DataFrame:
    """Return the matches with a per-group ``match_no`` and the pre-match ``home_elo`` and ``away_elo``."""
    passthrough_columns = [name for name in steps.columns if name != "entry_rating"]
    schema = StructType([steps.schema[name] for name in passthrough_columns])
    schema = (
        schema.add("match_no", "long")
        .add("home_elo", "double")
        .add("away_elo", "double")
    )

    def rate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        state = RatingState(params)
        match_no = 0
        for batch in batches:
            rating_rows = []
            for (
                key,
                season,
                home_team,
                away_team,
                score,
                entry_rating,
            ) in iter_keyed_rows([batch], group_keys, _STEP_COLUMNS):
                if key != current_key:
                    current_key = key
                    state = RatingState(params)
                    match_no = 0
                if season is None:
                    state.enter(home_team, entry_rating)
                else:
                    match_no += 1
                    rating_rows.append(
                        (match_no, *state.play(season, home_team, away_team, score))
                    )
            if rating_rows:
                matches = batch.select(passthrough_columns).filter(
                    batch["season"].is_valid()
                )
                yield pa.record_batch(
                    [*matches.columns, *map(pa.array, zip(*rating_rows))],
                    names=schema.names,
                )

    return _partition_and_sort(steps, group_keys, order).mapInArrow(
        rate_partition, schema
    )


def snapshot_steps(
    steps: DataFrame, group_keys: Sequence[str], order: Sequence[str], params: EloParams
) -> DataFrame:
    """Return ``first_rating``, closing ``rating`` and ``appearances`` per group, season and team seen so far."""
    column_types = dict(steps.select(*group_keys, "season").dtypes) | {"team": "string"}
    column_types |= dict.fromkeys(
        ("first_rating", "rating"), dict(steps.dtypes)["entry_rating"]
    ) | {"appearances": "long"}

    def iter_snapshots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in groupby(
            iter_keyed_rows(batches, group_keys, _STEP_COLUMNS), itemgetter(0)
        ):
            state = RatingState(params)
            for season, season_rows in groupby(rows, itemgetter(1)):
                if season is None:
                    for _, _, team, _, _, entry_rating in season_rows:
                        state.enter(team, entry_rating)
                    continue
                appearances = Counter()
                for _, _, home_team, away_team, score, _ in season_rows:
                    state.play(season, home_team, away_team, score)
                    appearances[home_team] += 1
                    appearances[away_team] += 1
                for team, rating in state.ratings.items():
                    yield *key, season, team, state.first_ratings[
                        team
                    ], rating, appearances[team]

    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())
    sorted_steps = _partition_and_sort(steps, group_keys, order).select(
        *group_keys, *_STEP_COLUMNS
    )
    return sorted_steps.mapInArrow(
        lambda batches: to_batches(iter_snapshots(batches), list(column_types)), schema
    )


def vectorize_params(candidates: Sequence[EloParams]) -> EloParams:
    """Stack parameter sets into one array-valued ``EloParams``. Ratings computed with it are also arrays."""
    return EloParams(
        *np.array([astuple(candidate) for candidate in candidates], dtype=float).T
    )


def score_steps(
    steps: DataFrame, group_keys: Sequence[str], order: Sequence[str], params: EloParams
) -> DataFrame:
    """Return the ``matches`` count and total ``squared_error`` per group and ``candidate``.

    The first group key must be the league. ``params`` holds all candidates (see ``vectorize_params``),
    so the matches are shuffled and read only once.
    """

    def sum_squared_errors(
        home_elo: np.ndarray, away_elo: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        p_draw = params.draw_constant * np.exp(
            -np.abs(home_elo - away_elo) / RATING_SCALE
        )
        p_home = expected_score(home_elo, away_elo, params.home_advantage) - p_draw / 2
        probabilities = (p_home, p_draw, 1 - p_home - p_draw)
        return sum(
            (p - (scores[:, None] == score)) ** 2
            for p, score in zip(probabilities, HOME_SCORES)
        ).sum(axis=0)

    def replay_group(rows: Iterator[tuple]) -> Iterator[tuple]:
        state = RatingState(params)
        for _, season, home_team, away_team, score, entry_rating in rows:
            if season is None:
                state.enter(home_team, entry_rating)
            else:
                yield *state.play(season, home_team, away_team, score), score

    def score_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (league, *_), rows in groupby(
            iter_keyed_rows(batches, group_keys, _STEP_COLUMNS), itemgetter(0)
        ):
            rated_matches, match_count, total_errors = (
                replay_group(rows),
                0,
                np.zeros_like(params.k_factor),
            )
            while chunk := list(islice(rated_matches, ROWS_PER_BATCH)):
                match_count += len(chunk)
                total_errors += sum_squared_errors(*map(np.array, zip(*chunk)))
            yield from (
                (league, candidate, match_count, error)
                for candidate, error in enumerate(total_errors.tolist())
            )

    sorted_steps = _partition_and_sort(steps, group_keys, order).select(
        *group_keys, *_STEP_COLUMNS
    )
    return sorted_steps.mapInArrow(
        lambda batches: to_batches(
            score_groups(batches), ["league", "candidate", "matches", "squared_error"]
        ),
        "league string, candidate long, matches long, squared_error double",
    )
