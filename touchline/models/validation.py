"""Out-of-sample evaluation: walk-forward validation, hyperparameter tuning and holdout comparison."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, lit, row_number

from touchline.functions.elo import outcome_probabilities
from touchline.functions.numeric import round_for_comparison, share
from touchline.functions.outcomes import (
    OUTCOMES,
    brier,
    most_likely_outcome,
    probability_columns,
)
from touchline.models.classifiers import Settings, TrainingSet
from touchline.models.ensemble import (
    ENSEMBLE,
    OutcomeModels,
    unpivot_predictions,
    unpack_probabilities,
)
from touchline.operators.matches import MATCH_ID, filter_season
from touchline.session import map_concurrently, materialize, create_literal_dataframe

MIN_TRAINING_MATCHES = 100

SEARCH_GRID: Mapping[str, Sequence[Settings]] = {
    "logistic": [{"regParam": reg_param} for reg_param in (0.005, 0.05, 0.5)],
    "forest": [{"maxDepth": depth} for depth in (3, 5, 7)],
    "boosted": [{"maxDepth": depth} for depth in (2, 3)],
    "neural": [{"hidden": 6, "maxIter": 10}, {"hidden": 12, "maxIter": 25}],
}


@dataclass(frozen=True)
class _Fold:
    """A walk-forward fold: one test season, with all earlier seasons as training data."""

    training: TrainingSet
    test: DataFrame

    @classmethod
    def of(cls, features: DataFrame, season: str) -> _Fold:
        """Build a fold, materializing both splits so that fitting and scoring do not rescan all seasons."""
        training = TrainingSet.of(features.filter(col("season") < season))
        return cls(
            training, materialize(filter_season(features, season).hint("rebalance"))
        )

    def run(self, kind: str, settings: Settings | None) -> Row:
        classifier = self.training.fit(kind, settings)
        model = OutcomeModels(
            self.training.preparation,
            {kind: classifier},
            {kind: 1.0},
            self.training.base_rates,
        )
        result = col("result")
        scores = model.score(self.test).agg(
            lit(self.training.matches).alias("train_matches"),
            F.count("*").alias("test_matches"),
            share(most_likely_outcome(unpack_probabilities(kind)) == result).alias(
                "accuracy"
            ),
            avg(brier(unpack_probabilities(kind), result)).alias("brier"),
            avg(
                brier(outcome_probabilities(col("home_elo"), col("away_elo")), result)
            ).alias("elo_brier"),
        )
        return scores.first()


_FOLD_SCORES_SCHEMA = "train_matches bigint, test_matches bigint, accuracy double, brier double, elo_brier double"


def walk_forward_seasons(features: DataFrame) -> list[str]:
    """Return the seasons whose prior history contains enough training matches and all three outcomes."""
    counts = features.groupBy("season").agg(
        *(count_if(col("result") == outcome) for outcome in OUTCOMES)
    )
    seasons, prior_counts = [], [0] * len(OUTCOMES)
    for season, *season_counts in sorted(counts.collect()):
        if all(prior_counts) and sum(prior_counts) >= MIN_TRAINING_MATCHES:
            seasons.append(season)
        prior_counts = [
            total + count for total, count in zip(prior_counts, season_counts)
        ]
    return seasons


def cross_validate(
    features: DataFrame, kind: str = "logistic", settings: Settings | None = None
) -> DataFrame:
    """Evaluate each season with a model fitted only on earlier seasons, alongside the Elo baseline.

    MLlib's CrossValidator assigns folds randomly, which would leak future data into training.
    """
    spark = features.sparkSession
    rows = map_concurrently(
        spark,
        lambda season: (season, *_Fold.of(features, season).run(kind, settings)),
        walk_forward_seasons(features),
    )
    return create_literal_dataframe(
        spark, rows, f"season string, {_FOLD_SCORES_SCHEMA}"
    )


def tune_hyperparameters(
    features: DataFrame, grid: Mapping[str, Sequence[Settings]] = SEARCH_GRID
) -> DataFrame:
    """Run a grid search over the walk-forward folds and flag the best ``settings`` (as JSON) per model kind."""
    spark = features.sparkSession
    folds = map_concurrently(
        spark, lambda season: _Fold.of(features, season), walk_forward_seasons(features)
    )
    candidates = [
        (kind, settings) for kind, options in grid.items() for settings in options
    ]

    def run_trial(trial: tuple[tuple[str, Settings], _Fold]) -> tuple:
        (kind, settings), fold = trial
        return kind, json.dumps(settings, sort_keys=True), *fold.run(kind, settings)

    rows = map_concurrently(spark, run_trial, product(candidates, folds))
    test_size = col("test_matches")
    scores = (
        create_literal_dataframe(
            spark, rows, f"model_kind string, settings string, {_FOLD_SCORES_SCHEMA}"
        )
        .groupBy("model_kind", "settings")
        .agg(
            F.count("*").alias("folds"),
            F.sum(test_size).alias("test_matches"),
            *(
                (F.sum(test_size * col(name)) / F.sum(test_size)).alias(name)
                for name in ("accuracy", "brier", "elo_brier")
            ),
        )
    )
    rank = row_number().over(
        Window.partitionBy("model_kind").orderBy(
            round_for_comparison(col("brier")), "settings"
        )
    )
    return scores.withColumn("is_best", rank == 1)


def get_best_settings(tuning_results: DataFrame) -> dict[str, Settings]:
    """Return the best settings per model kind from the output of ``tune_hyperparameters``."""
    return {
        row.model_kind: json.loads(row.settings)
        for row in tuning_results.filter("is_best").collect()
    }


def predictions_with_baselines(models: OutcomeModels, holdout: DataFrame) -> DataFrame:
    """Return holdout predictions from each model, the Elo baseline and the training base rates."""
    baselines = {
        "elo": array(*outcome_probabilities(col("home_elo"), col("away_elo"))),
        "base_rate": lit(list(models.base_rates)),
    }
    scored = models.score(holdout).withColumns(baselines)
    predictions = unpivot_predictions(
        scored,
        [*models.classifiers, ENSEMBLE, *baselines],
        [*MATCH_ID, "season", "result"],
    )
    predicted_outcome = most_likely_outcome(
        [round_for_comparison(p) for p in probability_columns()]
    )
    return predictions.withColumnRenamed("model_kind", "model_name").withColumn(
        "predicted", predicted_outcome
    )
