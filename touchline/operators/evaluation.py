"""Evaluation metrics for predictions: rows with ``model_name``, a match, its ``result`` and three probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    grouping,
    lit,
    row_number,
    stddev_samp,
    struct,
    when,
)

from touchline.functions.numeric import round_for_comparison, safe_divide, share
from touchline.functions.outcomes import (
    PROBABILITIES,
    brier,
    explode_outcomes,
    log_loss,
    select_by_outcome,
    probability_columns,
)
from touchline.operators.features import FORM_MATCHES
from touchline.operators.matches import LEAGUE_SEASON, MATCH_ID, join_to_matches

ACCURACY_TARGET = 0.6
CLOSE_GAP, LOPSIDED_GAP = 50, 150
EARLY_SEASON_MATCHES = 3


def _is_correct_prediction() -> Column:
    return col("predicted") == col("result")


def score_predictions(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the match count, accuracy and mean Brier score for each group."""
    return predictions.groupBy(*keys).agg(
        count("*").alias("matches"),
        share(_is_correct_prediction()).alias("accuracy"),
        avg(brier(probability_columns(), col("result"))).alias("brier"),
    )


def roll_up_seasons(
    df: DataFrame, keys: Sequence[str], top_scope: str, *aggregates: Column
) -> DataFrame:
    """Aggregate per season, per league and overall using grouping sets.

    ``scope`` identifies the aggregation level. ``league`` and ``season`` are ``all`` where they are rolled up.
    """
    grouping_sets = [[*keys, *LEAGUE_SEASON], [*keys, "league"], list(keys)]
    scope = (
        when(grouping("season") == 0, "season")
        .when(grouping("league") == 0, "league")
        .otherwise(top_scope)
    )
    rollup = df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        scope.alias("scope"), *aggregates
    )
    return rollup.fillna("all", list(LEAGUE_SEASON))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute each model's accuracy and per-outcome precision and recall, overall, by league and by season."""
    confusion_matrix = predictions.groupBy(
        "model_name", *LEAGUE_SEASON, "predicted", "result"
    ).count()

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_predicted = col("predicted") == col("outcome")
    is_actual = col("result") == col("outcome")
    metrics = {
        "matches": F.sum("count"),
        "accuracy": count_where(_is_correct_prediction()) / F.sum("count"),
        "n_predicted": count_where(is_predicted),
        "n_actual": count_where(is_actual),
        "hits": count_where(is_predicted & is_actual),
        "class_precision": safe_divide(
            count_where(is_predicted & is_actual), count_where(is_predicted)
        ),
        "class_recall": safe_divide(
            count_where(is_predicted & is_actual), count_where(is_actual)
        ),
    }
    aggregates = (expr.alias(name) for name, expr in metrics.items())
    scores = roll_up_seasons(
        confusion_matrix.select("*", explode_outcomes()),
        ["model_name", "outcome"],
        "model",
        *aggregates,
    )
    return scores.select("scope", "model_name", *LEAGUE_SEASON, "outcome", *metrics)


def model_consistency(predictions: DataFrame, min_matches: int = 10) -> DataFrame:
    """Summarise each model's accuracy across league seasons with at least ``min_matches`` and report the worst one."""
    season_scores = score_predictions(
        predictions, ["model_name", *LEAGUE_SEASON]
    ).filter(col("matches") >= min_matches)
    worst_season = F.min(struct("accuracy", *LEAGUE_SEASON))
    return season_scores.groupBy("model_name").agg(
        count("*").alias("cells"),
        count_if(col("accuracy") > ACCURACY_TARGET).alias("cells_on_target"),
        avg("accuracy").alias("mean_accuracy"),
        stddev_samp("accuracy").alias("std_accuracy"),
        F.min("accuracy").alias("min_accuracy"),
        F.max("accuracy").alias("max_accuracy"),
        *(worst_season[name].alias(f"worst_{name}") for name in LEAGUE_SEASON),
    )


def evaluate_stress_slices(
    predictions: DataFrame, rated_matches: DataFrame, experience: DataFrame
) -> DataFrame:
    """Score each model on all matches and on each stress slice. A match can belong to several slices."""
    elo_gap = F.round(F.abs(col("home_elo") - col("away_elo")), 6)
    slice_conditions = {
        "all": lit(True),
        "close": elo_gap < CLOSE_GAP,
        "lopsided": elo_gap >= LOPSIDED_GAP,
        "little_history": col("played") < FORM_MATCHES,
        "early_season": col("season_played") < EARLY_SEASON_MATCHES,
    }
    slice_names = array_compact(
        array(*(when(condition, name) for name, condition in slice_conditions.items()))
    )
    matches = rated_matches.join(experience, list(MATCH_ID)).select(
        *MATCH_ID, slice_names.alias("slices")
    )
    sliced_predictions = join_to_matches(predictions, matches).withColumn(
        "slice_name", explode("slices")
    )
    return score_predictions(sliced_predictions, ["model_name", "slice_name"])


def confidence_thresholds(
    predictions: DataFrame, threshold_pcts: Sequence[int] = range(20, 91, 5)
) -> DataFrame:
    """Compute precision and recall per model, outcome and confidence threshold.

    ``is_best`` marks the threshold that maximises true minus false positives. Ties go to the highest threshold.
    """
    confidence_pct = floor(
        round_for_comparison(
            100 * select_by_outcome(col("outcome"), probability_columns())
        )
    )
    confidence_bins = (
        predictions.select("model_name", "result", *PROBABILITIES, explode_outcomes())
        .groupBy("model_name", "outcome", confidence_pct.alias("percent"))
        .agg(
            count("*").alias("cases"),
            count_if(col("outcome") == col("result")).alias("happened"),
        )
    )
    is_flagged = col("percent") >= col("threshold_pct")
    n_flagged, true_positives = (
        F.sum(when(is_flagged, col(name)).otherwise(0))
        for name in ("cases", "happened")
    )
    curve = (
        confidence_bins.withColumn("threshold_pct", explode(lit(list(threshold_pcts))))
        .groupBy("model_name", "outcome", "threshold_pct")
        .agg(
            n_flagged.alias("flagged"),
            true_positives.alias("hits"),
            safe_divide(true_positives, n_flagged).alias("class_precision"),
            safe_divide(true_positives, F.sum("happened")).alias("class_recall"),
            (true_positives - (n_flagged - true_positives)).alias("net_gain"),
        )
    )
    rank_window = Window.partitionBy("model_name", "outcome").orderBy(
        desc("net_gain"), desc("threshold_pct")
    )
    return curve.withColumn("is_best", row_number().over(rank_window) == 1)


def cost_thresholds(
    predictions: DataFrame,
    tuning_season: str,
    cost_pcts: Sequence[int],
    threshold_pcts: Sequence[int] = range(0, 101, 5),
) -> DataFrame:
    """Compute tuning and test hits and gain per ``model_kind``, outcome, false positive cost and confidence threshold.

    ``is_best`` marks the threshold with the highest gain in ``tuning_season``. Ties go to the highest threshold.
    Later seasons form the test set and never affect the selection.
    """
    confidence_pct = floor(
        round_for_comparison(
            100 * select_by_outcome(col("outcome"), probability_columns())
        )
    )
    split = when(col("season") == tuning_season, "tune").when(
        col("season") > tuning_season, "test"
    )
    confidence_bins = (
        predictions.select(
            "model_kind",
            "result",
            *PROBABILITIES,
            split.alias("part"),
            explode_outcomes(),
        )
        .groupBy("model_kind", "outcome", "part", confidence_pct.alias("percent"))
        .agg(
            count("*").alias("cases"),
            count_if(col("outcome") == col("result")).alias("happened"),
        )
        .withColumn("cost_pct", explode(lit(sorted(set(cost_pcts)))))
        .withColumn("threshold_pct", explode(lit(sorted(set(threshold_pcts)))))
    )

    def sum_where(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)).otherwise(0))

    metrics = {}
    for name in ("tune", "test"):
        is_flagged = (col("part") == name) & (col("percent") >= col("threshold_pct"))
        n_flagged = sum_where("cases", is_flagged)
        true_positives = sum_where("happened", is_flagged)
        gain = (
            100 * true_positives - (n_flagged - true_positives) * col("cost_pct")
        ) / 100
        metrics |= {
            f"{name}_flagged": n_flagged,
            f"{name}_hits": true_positives,
            f"{name}_gain": gain,
        }
    metrics["test_precision"] = safe_divide(
        metrics["test_hits"], metrics["test_flagged"]
    )
    metrics["test_recall"] = safe_divide(
        metrics["test_hits"], sum_where("happened", col("part") == "test")
    )
    group_keys = ["model_kind", "outcome", "cost_pct"]
    curve = confidence_bins.groupBy(*group_keys, "threshold_pct").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("tune_gain"), desc("threshold_pct")
    )
    return curve.withColumn("is_best", row_number().over(rank_window) == 1)


def benchmark_against_market(
    predictions: DataFrame, elo_predictions: DataFrame, consensus: DataFrame
) -> DataFrame:
    """Compare each model's Brier score and log loss with Elo and the market on the same matches, per league."""

    def build_rename_map(source: str) -> dict[str, str]:
        return {name: f"{source}_{name}" for name in PROBABILITIES}

    elo, market = (
        df.select(*MATCH_ID, *PROBABILITIES).withColumnsRenamed(
            build_rename_map(source)
        )
        for source, df in (("elo", elo_predictions), ("market", consensus))
    )
    matches = join_to_matches(
        predictions.withColumnsRenamed(build_rename_map("model")),
        elo.join(market, list(MATCH_ID)),
    )
    scores = (
        avg(score_fn(probability_columns(f"{source}_"), col("result"))).alias(
            f"{source}_{name}"
        )
        for name, score_fn in (("brier", brier), ("log_loss", log_loss))
        for source in ("model", "elo", "market")
    )
    return matches.groupBy("model_name", "league").agg(
        count("*").alias("matches"), *scores
    )
