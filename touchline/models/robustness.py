"""Permutation feature importance and stress tests of fitted models against a degraded feed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    first,
    inline,
    lead,
    lit,
    pmod,
    row_number,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from touchline.functions.incidents import SIDE_SUFFIXES, is_counted
from touchline.functions.numeric import round_for_comparison, uniform_hash
from touchline.models.ensemble import OutcomeModels
from touchline.operators.evaluation import score_predictions
from touchline.operators.features import FEATURES, prematch_features
from touchline.operators.matches import (
    MATCH_ID,
    extract_match_events,
    aggregate_match_stats,
    filter_usable_matches,
    with_result,
)

_SHUFFLE_BLOCK_ROWS = 500
_BASELINE_CASE = "none"


@dataclass(frozen=True)
class FeedFault:
    """A simulated feed fault, defined by the fractions of rows or leagues it affects."""

    name: str
    rows_lost: float = 0.0
    sides_swapped: float = 0.0
    leagues_without_history: float = 0.0


FEED_FAULTS = (
    FeedFault("thinned_20pct", rows_lost=0.2),
    FeedFault("thinned_50pct", rows_lost=0.5),
    FeedFault("noisy_20pct", sides_swapped=0.2),
    FeedFault("leagues_missing_50pct", leagues_without_history=0.5),
)


def _with_degradation(scores: DataFrame, case_col: str) -> DataFrame:
    """Add each case's Brier score increase and accuracy drop relative to the same model's baseline."""

    def get_baseline(metric: str) -> Column:
        return F.max(when(col(case_col) == _BASELINE_CASE, col(metric))).over(
            Window.partitionBy("model_kind")
        )

    return scores.withColumns(
        {
            "brier_increase": col("brier") - get_baseline("brier"),
            "accuracy_drop": get_baseline("accuracy") - col("accuracy"),
        }
    )


def permutation_importance(models: OutcomeModels, holdout: DataFrame) -> DataFrame:
    """Measure how much each model's holdout metrics degrade when each feature is permuted.

    Unlike coefficients or split counts, this is comparable across model kinds. Matches are hashed
    into small blocks, and each takes the feature value from the next match in its block.
    """
    match_hash = xxhash64(*MATCH_ID)
    block_window = Window.partitionBy(
        pmod(match_hash, math.ceil(holdout.count() / _SHUFFLE_BLOCK_ROWS) or 1)
    ).orderBy(match_hash)
    feature_struct = struct(*FEATURES)
    cases = (
        holdout.withColumn(
            "donor",
            coalesce(
                lead(feature_struct).over(block_window),
                first(feature_struct).over(block_window),
            ),
        )
        .withColumn("feature_name", explode(lit([_BASELINE_CASE, *FEATURES])))
        .select(
            "feature_name",
            "result",
            *(
                when(col("feature_name") == name, col("donor")[name])
                .otherwise(col(name))
                .alias(name)
                for name in FEATURES
            ),
        )
    )
    scores = _with_degradation(
        score_predictions(models.predict(cases), ["model_kind", "feature_name"]),
        "feature_name",
    )
    rank_window = Window.partitionBy("model_kind").orderBy(
        round_for_comparison(col("brier_increase")).desc(), "feature_name"
    )
    return scores.filter(col("feature_name") != _BASELINE_CASE).select(
        "model_kind",
        "feature_name",
        "matches",
        "brier_increase",
        "accuracy_drop",
        row_number().over(rank_window).alias("importance_rank"),
    )


def degraded_features(
    incidents: DataFrame, faults: Sequence[FeedFault], holdout_start: str
) -> DataFrame:
    """Recompute the pre-match features under each simulated fault, labelled by ``scenario``.

    Every league is replicated per fault, so all scenarios share a single scan and replay.
    """
    fault_cols = inline(
        array(
            *(
                struct(*(lit(value).alias(name) for name, value in vars(fault).items()))
                for fault in faults
            )
        )
    )
    event_key = [*MATCH_ID, "event_time", "incident", "incident_number"]
    sampling_cols = {
        "loss_draw": uniform_hash(lit("loss"), *event_key),
        "swap_draw": when(
            is_counted(col("incident")), uniform_hash(lit("swap"), *event_key)
        ),
        "history_draw": when(
            col("event_ts") < lit(holdout_start).cast("timestamp_ntz"),
            uniform_hash("league"),
        ),
    }
    is_dropped = (col("loss_draw") < col("rows_lost")) | (
        col("history_draw") < col("leagues_without_history")
    )
    suffixes = "".join(SIDE_SUFFIXES.values())
    swapped_incident = when(
        col("swap_draw") < col("sides_swapped"),
        translate("incident", suffixes, suffixes[::-1]),
    )
    events = (
        extract_match_events(incidents)
        .withColumns(sampling_cols)
        .select("*", fault_cols)
        .filter(~is_dropped.eqNullSafe(True))
        .withColumns(
            {
                "incident": swapped_incident.otherwise(col("incident")),
                "league": concat_ws("/", "name", "league"),
            }
        )
    )
    features = prematch_features(
        filter_usable_matches(with_result(aggregate_match_stats(events)))
    )
    key_parts = split("league", "/", 2)
    return features.withColumns({"scenario": key_parts[0], "league": key_parts[1]})


def stress_scores(
    models: OutcomeModels, holdout: DataFrame, degraded: DataFrame
) -> DataFrame:
    """Evaluate predictions from degraded features against the true holdout results, per model and scenario."""
    degraded_holdout = holdout.select(*MATCH_ID, "result").join(
        degraded.select(*MATCH_ID, "scenario", *FEATURES), list(MATCH_ID)
    )
    cases = degraded_holdout.unionByName(
        holdout.withColumn("scenario", lit(_BASELINE_CASE)).select(
            *degraded_holdout.columns
        )
    )
    return _with_degradation(
        score_predictions(models.predict(cases), ["model_kind", "scenario"]), "scenario"
    )
