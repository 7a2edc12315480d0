"""Training, blending, persistence and scoring for the ensemble of outcome models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    least,
    lit,
    map_from_arrays,
    struct,
)

from touchline.functions.outcomes import (
    PROBABILITIES,
    most_likely_outcome,
    probability_columns,
)
from touchline.models.classifiers import (
    MODEL_KINDS,
    MATCH_INPUTS,
    Settings,
    TrainingSet,
    predicted_probabilities,
)
from touchline.operators.blending import fit_blend
from touchline.session import (
    map_concurrently,
    run_concurrently,
    create_literal_dataframe,
)
from touchline.sources.filesystem import replacing

ENSEMBLE = "ensemble"
HOLDOUT_START = "2023-08-01"
_PREPROCESSING_DIR = "preparation"
_MANIFEST_SCHEMA = "kinds array<string>, weights array<double>, base_rates array<double>, holdout_start string"


@dataclass(frozen=True)
class OutcomeModels:
    """Fitted classifiers by kind, with their shared preprocessing pipeline and ensemble weights."""

    preparation: PipelineModel
    classifiers: Mapping[str, PipelineModel]
    weights: Mapping[str, float]
    base_rates: Sequence[float]
    holdout_start: str = HOLDOUT_START

    def score(self, features: DataFrame) -> DataFrame:
        """Add an array column of home, draw and away probabilities for each classifier and the ``ensemble``."""
        scored = self.preparation.transform(features)
        for classifier in self.classifiers.values():
            scored = classifier.transform(scored)
        prediction_cols = (
            predicted_probabilities(kind).alias(kind) for kind in self.classifiers
        )
        weighted = (
            [weight * p for p in unpack_probabilities(kind)]
            for kind, weight in self.weights.items()
        )
        blended = (least(sum(terms), lit(1.0)) for terms in zip(*weighted))
        return scored.select(*features.columns, *prediction_cols).withColumn(
            ENSEMBLE, array(*blended)
        )

    def predict(
        self, features: DataFrame, kinds: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one row per input row and ``model_kind``, with ``weight``, probabilities and ``predicted``.

        ``kinds`` defaults to every classifier and the ensemble.
        """
        predictions = unpivot_predictions(
            self.score(features),
            kinds or (*self.classifiers, ENSEMBLE),
            features.columns,
        )
        weights = map_from_arrays(
            lit([*self.weights, ENSEMBLE]), lit([*self.weights.values(), 1.0])
        )
        return predictions.withColumns(
            {
                "weight": weights[col("model_kind")],
                "predicted": most_likely_outcome(probability_columns()),
            }
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save all artifacts needed for scoring.

        The manifest is cleared first and written last, so a partial save cannot be loaded.
        """

        def write_manifest(rows: list[tuple]) -> None:
            with replacing(spark, f"{model_dir}/manifest") as target:
                create_literal_dataframe(spark, rows, _MANIFEST_SCHEMA).write.json(
                    target
                )

        def write_pipeline(name: str) -> None:
            with replacing(spark, f"{model_dir}/{name}") as target:
                pipelines[name].save(target)

        write_manifest([])
        pipelines = {_PREPROCESSING_DIR: self.preparation, **self.classifiers}
        map_concurrently(spark, write_pipeline, pipelines)
        write_manifest(
            [
                (
                    list(self.weights),
                    list(self.weights.values()),
                    list(self.base_rates),
                    self.holdout_start,
                )
            ]
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> OutcomeModels:
        manifest = (
            spark.read.schema(_MANIFEST_SCHEMA).json(f"{model_dir}/manifest").first()
        )
        if manifest is None:
            raise FileNotFoundError(f"{model_dir} holds no completely saved ensemble")
        preprocessor, *classifiers = map_concurrently(
            spark,
            lambda name: PipelineModel.load(f"{model_dir}/{name}"),
            [_PREPROCESSING_DIR, *manifest.kinds],
        )
        return cls(
            preprocessor,
            dict(zip(manifest.kinds, classifiers)),
            dict(zip(manifest.kinds, manifest.weights)),
            manifest.base_rates,
            manifest.holdout_start,
        )


def unpack_probabilities(kind: str) -> list[Column]:
    """Split a probability array added by ``OutcomeModels.score`` into three columns."""
    return [col(kind)[i] for i in range(len(PROBABILITIES))]


def unpivot_predictions(
    scored: DataFrame, kinds: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the probability arrays of ``kinds`` into rows of ``model_kind`` and three probabilities."""
    prediction_structs = (
        struct(
            lit(kind).alias("model_kind"),
            *(
                p.alias(name)
                for p, name in zip(unpack_probabilities(kind), PROBABILITIES)
            ),
        )
        for kind in kinds
    )
    return scored.select(*passthrough_cols, inline(array(*prediction_structs)))


def split_holdout(
    features: DataFrame, holdout_start: str = HOLDOUT_START
) -> tuple[DataFrame, DataFrame]:
    """Split matches into a training set (kick-off before ``holdout_start``) and a holdout set."""
    is_training = col("kickoff_ts") < lit(holdout_start).cast("timestamp_ntz")
    return features.filter(is_training), features.filter(~is_training)


def fit_models(
    training: DataFrame,
    kinds: Sequence[str] = MODEL_KINDS,
    settings: Mapping[str, Settings] | None = None,
    inputs: Mapping[str, str] = MATCH_INPUTS,
) -> OutcomeModels | None:
    """Fit equally weighted classifiers concurrently, or return None if any outcome class is missing."""
    training_set = TrainingSet.of(training, inputs, reused=len(kinds) > 1)
    if training_set is None:
        return None
    classifiers = map_concurrently(
        training.sparkSession,
        lambda kind: training_set.fit(kind, (settings or {}).get(kind)),
        kinds,
    )
    weights = dict.fromkeys(kinds, 1 / len(kinds))
    return OutcomeModels(
        training_set.preparation,
        dict(zip(kinds, classifiers)),
        weights,
        training_set.base_rates,
    )


def fit_ensemble(
    features: DataFrame,
    holdout_start: str = HOLDOUT_START,
    settings: Mapping[str, Settings] | None = None,
) -> OutcomeModels | None:
    """Fit all four classifiers and their stacking weights on the matches before ``holdout_start``."""
    training, _ = split_holdout(features, holdout_start)
    models, weights = run_concurrently(
        features.sparkSession,
        lambda: fit_models(training, MODEL_KINDS, settings),
        lambda: _fit_stacking_weights(training, settings),
    )
    return (
        None
        if models is None
        else replace(models, weights=weights, holdout_start=holdout_start)
    )


def _fit_stacking_weights(
    training: DataFrame, settings: Mapping[str, Settings] | None
) -> dict[str, float]:
    """Fit ensemble weights on out-of-sample predictions for the last training season.

    One season is a small sample, so the result is shrunk halfway toward equal weights. Falls back to
    equal weights if there is too little history for a validation split.
    """
    equal_weight = 1 / len(MODEL_KINDS)
    is_last_season = col("season") == training.agg(F.max("season")).first()[0]
    base_models = fit_models(training.filter(~is_last_season), MODEL_KINDS, settings)
    if base_models is None:
        return dict.fromkeys(MODEL_KINDS, equal_weight)
    blend = fit_blend(
        base_models.score(training.filter(is_last_season)), concat(*MODEL_KINDS)
    )
    return {
        kind: (weight + equal_weight) / 2
        for kind, weight in zip(MODEL_KINDS, blend.weights)
    }
