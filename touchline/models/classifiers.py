"""The four match outcome classifiers and their shared feature preprocessing."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, stddev_pop, struct

from touchline.functions.numeric import share
from touchline.functions.outcomes import OUTCOMES, select_by_outcome
from touchline.operators.features import FEATURES
from touchline.operators.matches import MATCH_ID
from touchline.session import map_concurrently, materialize

Settings = Mapping[str, Any]

# MLlib parameters, plus the size of the network's hidden layer. Football results are mostly
# noise, so the defaults keep every model small and well regularised.
DEFAULT_SETTINGS: Mapping[str, Settings] = {
    "logistic": {"regParam": 0.05, "maxIter": 30, "tol": 1e-5},
    "forest": {
        "numTrees": 50,
        "maxDepth": 5,
        "minInstancesPerNode": 20,
        "featureSubsetStrategy": "onethird",
    },
    "boosted": {
        "maxIter": 8,
        "maxDepth": 3,
        "stepSize": 0.1,
        "minInstancesPerNode": 40,
    },
    "neural": {"hidden": 6, "maxIter": 10},
}
MODEL_KINDS = tuple(DEFAULT_SETTINGS)
SEED = 7

# Input names mapped to SQL expressions. Trees cannot subtract features, so the Elo difference is added explicitly.
MATCH_INPUTS = {**{name: name for name in FEATURES}, "elo_gap": "home_elo - away_elo"}
_MIN_PARTITION_ROWS = 20_000
_MAX_PARTITION_ROWS = 1_000_000
_MIN_STDDEV = 1e-9


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors and the fitted preprocessing pipeline that produced them."""

    preparation: PipelineModel
    vectors: DataFrame
    matches: int
    base_rates: list[float]
    n_inputs: int

    @classmethod
    def of(
        cls,
        features: DataFrame,
        inputs: Mapping[str, str] = MATCH_INPUTS,
        reused: bool = True,
    ) -> TrainingSet | None:
        """Build a training set from a feature table, or return None if any outcome class is missing.

        Set ``reused`` to materialize the vectors for use in multiple fits.
        """
        class_rates = array(*(share(col("result") == outcome) for outcome in OUTCOMES))
        moments = (
            struct(avg(value), stddev_pop(value))
            for value in map(F.expr, inputs.values())
        )
        n_matches, base_rates, *input_stats = features.agg(
            count("*"), class_rates, *moments
        ).first()
        if not all(base_rates):
            return None
        preprocessor = _build_standardiser(inputs, input_stats)
        # Deterministic partitioning and row order make sampling in the tree models reproducible.
        sorted_df = features.repartition(
            _choose_num_partitions(features, n_matches), *MATCH_ID
        ).sortWithinPartitions(*MATCH_ID)
        label = select_by_outcome(col("result"), (0.0, 1.0, 2.0)).alias("label")
        vectors = preprocessor.transform(sorted_df).select(label, "features")
        return cls(
            preprocessor,
            materialize(vectors) if reused else vectors,
            n_matches,
            base_rates,
            len(inputs),
        )

    def fit(self, kind: str, settings: Settings | None = None) -> PipelineModel:
        """Fit one kind of classifier; ``settings`` override its defaults."""
        if kind not in MODEL_KINDS:
            raise ValueError(f"Unknown model kind {kind!r}; choose from {MODEL_KINDS}")
        params = {**DEFAULT_SETTINGS[kind], **(settings or {})}
        if kind == "boosted":
            return self._fit_boosted(params)
        if kind == "logistic":
            estimator = LogisticRegression(
                family="multinomial", **params, **_output_column_params(kind)
            )
        elif kind == "forest":
            estimator = RandomForestClassifier(
                seed=SEED, **params, **_output_column_params(kind)
            )
        else:
            layers = [self.n_inputs, params.pop("hidden"), len(OUTCOMES)]
            estimator = MultilayerPerceptronClassifier(
                layers=layers, seed=SEED, **params, **_output_column_params(kind)
            )
        return PipelineModel([estimator.fit(self.vectors)])

    def _fit_boosted(self, settings: Settings) -> PipelineModel:
        """Fit draw vs. non-draw and home vs. away models, since MLlib's GBTClassifier is binary only."""
        is_home = col("label") == 0
        is_draw = col("label") == 1
        binary_datasets = {
            "drawn": self.vectors.withColumn("label", is_draw.cast("double")),
            "decided": self.vectors.filter(~is_draw).withColumn(
                "label", is_home.cast("double")
            ),
        }

        def fit_binary(name: str) -> GBTClassificationModel:
            estimator = GBTClassifier(seed=SEED, **settings)
            output_params = {
                estimator.getParam(param): column
                for param, column in _output_column_params(name).items()
            }
            return estimator.fit(binary_datasets[name], output_params)

        return PipelineModel(
            map_concurrently(self.vectors.sparkSession, fit_binary, binary_datasets)
        )


def _build_standardiser(
    inputs: Mapping[str, str], input_stats: Sequence[tuple[float | None, float | None]]
) -> PipelineModel:
    """Build a pipeline that standardises each input and imputes missing values with the mean.

    MLlib's Imputer fails on all-null columns, which occur when the match history is short.
    """
    columns = []
    for (name, expr), (mean, stddev) in zip(inputs.items(), input_stats):
        centre = mean or 0.0
        scale = stddev if stddev and stddev > _MIN_STDDEV else 1.0
        # Round to nine significant digits so that floating-point summation order does not affect the model.
        columns.append(
            f"coalesce(({expr} - ({centre:.8e})) / {scale:.8e}, 0) AS scaled_{name}"
        )
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"scaled_{name}" for name in inputs], outputCol="features"
            ),
        ]
    )


def _choose_num_partitions(features: DataFrame, n_matches: int) -> int:
    """Choose enough partitions to use all cores, unless scheduling overhead would dominate each iteration."""
    cores = features.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(math.ceil(n_matches / _MIN_PARTITION_ROWS), cores)
    return max(target_partitions, math.ceil(n_matches / _MAX_PARTITION_ROWS))


def _output_column_params(name: str) -> dict[str, str]:
    return {
        "probabilityCol": f"{name}_vector",
        "rawPredictionCol": f"{name}_raw",
        "predictionCol": f"{name}_class",
    }


def predicted_probabilities(kind: str) -> Column:
    """Return an array of home, draw and away probabilities from a classifier's output columns."""
    if kind != "boosted":
        return vector_to_array(col(f"{kind}_vector"))
    p_draw, p_home_given_no_draw = (
        vector_to_array(col(f"{name}_vector"))[1] for name in ("drawn", "decided")
    )
    return array(
        (1 - p_draw) * p_home_given_no_draw,
        p_draw,
        (1 - p_draw) * (1 - p_home_given_no_draw),
    )
