"""Diagnostics for ratings and prices: distributions, sum-to-one checks and calibration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    stddev_samp,
    when,
)

from touchline.functions.elo import DEFAULT_ELO, EloParams, outcome_probabilities
from touchline.functions.numeric import round_for_comparison, share
from touchline.functions.outcomes import (
    PROBABILITIES,
    brier,
    explode_outcomes,
    select_by_outcome,
    probability_columns,
)
from touchline.operators.matches import KICKOFF_ORDER, LEAGUE_SEASON, RESULT_COLUMNS
from touchline.operators.ordered import aggregate_with_quantiles, build_ordered_groups
from touchline.operators.ratings import with_elo_ratings
from touchline.operators.skew import skew_aware_join
from touchline.session import materialize

_MICRO_SCALE = 1_000_000
_NOISE_FLOOR = 1e-12


def rating_histogram(rated_matches: DataFrame, bins: int = 30) -> DataFrame:
    """Build an equal-width histogram of pre-match ratings per league, season and side, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. A group with one
    distinct value uses a range of that value +/- 0.5. Ratings are binned as fixed-point integers
    (millionths), so rounding error never puts a boundary value in the wrong bin.
    """
    group_keys = [*LEAGUE_SEASON, "side"]
    side_ratings = rated_matches.select(
        *LEAGUE_SEASON, col("home_elo").alias("home"), col("away_elo").alias("away")
    )
    scaled_elo = (col("elo").cast("decimal(18,6)") * _MICRO_SCALE).cast("bigint")
    ratings = materialize(
        side_ratings.unpivot(list(LEAGUE_SEASON), None, "side", "elo").withColumn(
            "elo", scaled_elo
        )
    )

    padding = when(F.min("elo") == F.max("elo"), _MICRO_SCALE // 2).otherwise(0)
    ranges = ratings.groupBy(*group_keys).agg(
        (F.min("elo") - padding).alias("lo"), (F.max("elo") + padding).alias("hi")
    )
    bin_index = least(expr(f"(elo - lo) * {bins} div (hi - lo)"), lit(bins - 1))
    counts = (
        skew_aware_join(ratings, ranges, group_keys)
        .withColumn("place", bin_index)
        .groupBy(*group_keys, "lo", "hi")
        .agg(array(*(count_if(col("place") == n) for n in range(bins))).alias("counts"))
        .select(*group_keys, "lo", "hi", posexplode("counts").alias("bin", "n"))
    )
    lower, upper = (
        (col("lo") + (col("bin") + n) * (col("hi") - col("lo")) / bins) / _MICRO_SCALE
        for n in (0, 1)
    )
    return counts.select(
        *group_keys, "bin", lower.alias("bin_lo"), upper.alias("bin_hi"), "n"
    )


def probability_summary(priced_matches: DataFrame) -> DataFrame:
    """Compute per-league summary statistics and exact quartiles for each probability and their ``total``."""
    home, draw, away = probability_columns()
    measures = priced_matches.select(
        "league", *PROBABILITIES, (home + draw + away).alias("total")
    )
    stddev = stddev_samp("value")
    summary = aggregate_with_quantiles(
        measures.unpivot("league", None, "measure", "value"),
        ["league", "measure"],
        "value",
        {"q25": 0.25, "q50": 0.5, "q75": 0.75},
        [
            count("*").alias("n"),
            avg("value").alias("mean_value"),
            when(stddev < _NOISE_FLOOR, 0.0).otherwise(stddev).alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            count_if(col("value") < 0).alias("negatives"),
        ],
    )
    return summary.select(
        "league",
        "measure",
        "n",
        "mean_value",
        "std_value",
        "min_value",
        "q25",
        "q50",
        "q75",
        "max_value",
        "negatives",
    )


def price_calibration(priced_matches: DataFrame, bins: int = 10) -> DataFrame:
    """Compare the mean predicted probability with the observed rate per league, outcome and probability bin."""
    samples = priced_matches.select(
        "league", "result", *PROBABILITIES, explode_outcomes()
    )
    samples = samples.withColumn(
        "p", select_by_outcome(col("outcome"), probability_columns())
    )
    bin_index = greatest(
        lit(0), least(floor(round_for_comparison(col("p") * bins)), lit(bins - 1))
    )
    return samples.groupBy("league", "outcome", bin_index.cast("int").alias("bin")).agg(
        count("*").alias("n"),
        avg("p").alias("mean_probability"),
        share(col("outcome") == col("result")).alias("observed_rate"),
    )


def replay_order_impact(
    usable_matches: DataFrame, params: EloParams = DEFAULT_ELO
) -> DataFrame:
    """Compare Elo ratings replayed in match id order with those in kick-off order, per league and season.

    ``leaky_matches`` measures look-ahead leakage: matches that id order rates after one with a later kick-off.
    """
    id_order_ratings = with_elo_ratings(
        usable_matches.select(*RESULT_COLUMNS), params
    ).withColumnsRenamed(
        {"match_no": "id_no", "home_elo": "id_home_elo", "away_elo": "id_away_elo"}
    )
    combined_ratings = with_elo_ratings(id_order_ratings, params, KICKOFF_ORDER)
    replayed = (
        build_ordered_groups(combined_ratings, ["league"], ["id_no"])
        .running(maxima={"latest_seen": col("kickoff_ts")})
        .rows()
    )

    def mean_brier(prefix: str) -> Column:
        forecast = outcome_probabilities(
            col(f"{prefix}home_elo"), col(f"{prefix}away_elo"), params
        )
        return avg(brier(forecast, col("result")))

    home_shift, away_shift = (
        F.abs(col(f"id_{name}") - col(name)) for name in ("home_elo", "away_elo")
    )
    return replayed.groupBy(*LEAGUE_SEASON).agg(
        count("*").alias("matches"),
        count_if(col("latest_seen") > col("kickoff_ts")).alias("leaky_matches"),
        avg((home_shift + away_shift) / 2).alias("mean_rating_shift"),
        F.max(greatest(home_shift, away_shift)).alias("max_rating_shift"),
        mean_brier("id_").alias("id_order_brier"),
        mean_brier("").alias("kickoff_order_brier"),
    )
