"""Jobs that rate teams, price matches and check the rating model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.functions.elo import DEFAULT_ELO, EloParams
from touchline.operators import (
    diagnostics,
    goal_model,
    matches,
    pools,
    pricing,
    rating_fits,
    rating_lists,
    ratings,
    season_outlook,
    season_ratings,
)
from touchline.plans.inputs import Inputs, Leagues
from touchline.session import materialize, resolve_output_dir
from touchline.sources.digests import changed_groups
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.sinks import write_by_league, write_table


def priced_matches(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    output_dir: str | None = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Compute and write pre-match Elo ratings, outcome probabilities and fair odds for every match."""
    priced_df = pricing.priced_matches(
        Inputs(spark, tables_dir, leagues).matches(), params
    )
    return write_by_league(
        priced_df,
        f"{resolve_output_dir(spark, output_dir, 'priced_matches')}/priced_matches",
    )


def kickoff_prices(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Rate and price the usable matches in kick-off order to avoid look-ahead bias."""
    return Inputs(spark, tables_dir, leagues).kickoff_prices(params)


def price_fixtures(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Compute probabilities and fair odds for upcoming fixtures from current ratings."""
    return Inputs(spark, tables_dir, leagues).fixture_prices(params)


def final_ratings(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Return each team's rating and rank after its league's last match."""
    return ratings.final_ratings(Inputs(spark, tables_dir, leagues).matches(), params)


def filter_season(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    season: str = "2018-2019",
) -> DataFrame:
    """Return one season's matches, with ratings carried over from all earlier seasons."""
    score_columns = ("home_goals", "away_goals", "result")
    history_df = (
        Inputs(spark, tables_dir, leagues).matches().filter(col("season") <= season)
    )
    rated_df = ratings.with_elo_ratings(
        history_df.select(*matches.MATCH_KEY, *score_columns)
    )
    return matches.filter_season(rated_df, season).select(
        *matches.MATCH_KEY, "match_no", *score_columns, "home_elo", "away_elo"
    )


def warm_start_ratings(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Replay match history using the imported ratings as the initial state."""
    inputs = Inputs(spark, tables_dir, leagues)
    initial_ratings_df = rating_lists.filter_finite_ratings(
        inputs.table("imported_ratings")
    )
    return ratings.warm_start_ratings(inputs.matches(), initial_ratings_df, params)


def resume_season_ratings(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    output_dir: str | None = None,
    first_run_until: str = "2021-2022",
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Incrementally update the season-end rating snapshots and return the full table.

    The first run backfills seasons up to ``first_run_until``, then resumes from that state like any later
    run in the same directory. Each league is replayed from the snapshot preceding its earliest new
    or changed season.
    """
    job_dir = resolve_output_dir(spark, output_dir, "resume_season_ratings")
    snapshots = KeyedTable(
        spark,
        f"{job_dir}/season_ratings",
        matches.LEAGUE_SEASON,
        ratings.SNAPSHOT_SCHEMA,
    )
    results_df = materialize(
        Inputs(spark, tables_dir, leagues)
        .matches()
        .select(*matches.MATCH_KEY, "result")
    )

    def update_snapshots(history_df: DataFrame) -> None:
        with changed_groups(
            history_df, matches.LEAGUE_SEASON, f"{job_dir}/rated_seasons", params
        ) as changed_df:
            if leagues is not None:
                changed_df = changed_df.filter(col("league").isin(list(leagues)))
            snapshots.upsert(
                ratings.replay_changed_seasons(
                    snapshots.read(), history_df, changed_df, params
                ),
                covered=changed_df,
            )

    if not snapshots.exists():
        update_snapshots(results_df.filter(col("season") <= first_run_until))
    update_snapshots(results_df)
    return snapshots.read()


def fit_goal_model(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit each team's attack and defence strengths to goals scored, and price fixtures from expected goals."""
    inputs = Inputs(spark, tables_dir, leagues)
    output_dir = resolve_output_dir(spark, output_dir, "fit_goal_model")
    strengths_df = write_table(
        goal_model.fit_strengths(inputs.usable_scores()), f"{output_dir}/strengths"
    )
    forecasts_df = goal_model.forecast_goals(inputs.table("fixtures"), strengths_df)
    return write_table(
        pricing.with_fair_odds(forecasts_df), f"{output_dir}/fixture_prices"
    ).select(*forecasts_df.columns)


def simulate_season(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    trials: int = season_outlook.TRIALS,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Simulate the remaining fixtures to estimate each team's points, mean position and title probability."""
    inputs = Inputs(spark, tables_dir, leagues)
    scores_df = materialize(inputs.usable_scores())
    prices_df = pricing.price_fixtures(inputs.table("fixtures"), scores_df, params)
    return season_outlook.season_outlook(prices_df, scores_df, trials)


def league_mean_rating(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Return the mean imported rating for each league in the rating list or the fixtures."""
    inputs = Inputs(spark, tables_dir, leagues)
    return rating_lists.compute_league_mean_rating(
        inputs.table("imported_ratings"), inputs.table("fixtures")
    )


def season_regression(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Apply between-season regression to the imported ratings."""
    return rating_lists.apply_season_regression(
        Inputs(spark, tables_dir, leagues).table("imported_ratings"), params
    )


def seed_rating(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Assign an initial rating to each scheduled team missing from the imported ratings."""
    inputs = Inputs(spark, tables_dir, leagues)
    return rating_lists.seed_rating(
        inputs.table("imported_ratings"), inputs.table("fixtures"), params
    )


def fixture_rating_scenarios(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Price each fixture from the imported ratings and compute post-match ratings for each possible result."""
    inputs = Inputs(spark, tables_dir, leagues)
    return pricing.build_fixture_rating_scenarios(
        inputs.table("fixtures"), inputs.table("imported_ratings"), params
    )


def schedule_adjusted_ratings(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Fit team ratings over each full season, adjusting for strength of schedule."""
    return season_ratings.compute_schedule_adjusted_ratings(
        Inputs(spark, tables_dir, leagues).usable_scores(), params
    )


def rating_pools(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Find connected components of teams linked by matches; ratings are only comparable within a component."""
    return pools.rating_pools(Inputs(spark, tables_dir, leagues).matches())


def rating_parameter_sweep(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Find the K-factor, home advantage and season regression that best predict each league's results."""
    return rating_fits.sweep_rating_parameters(
        Inputs(spark, tables_dir, leagues).usable_scores()
    )


def fit_pricing_constants(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Fit each league's home advantage and draw constant to its results."""
    return rating_fits.fit_pricing_constants(
        Inputs(spark, tables_dir, leagues).kickoff_prices()
    )


def rating_histogram(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None, bins: int = 30
) -> DataFrame:
    """Compute a histogram of pre-match ratings per league, season and side."""
    return diagnostics.rating_histogram(
        Inputs(spark, tables_dir, leagues).rated(), bins
    )


def probability_summary(
    spark: SparkSession, tables_dir: str, leagues: Leagues = None
) -> DataFrame:
    """Summarise each league's probabilities to check that they sum to 1 and are non-negative."""
    return diagnostics.probability_summary(
        pricing.with_probabilities(Inputs(spark, tables_dir, leagues).rated())
    )


def price_calibration(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Compare predicted Elo probabilities with observed outcome frequencies."""
    return diagnostics.price_calibration(
        Inputs(spark, tables_dir, leagues).kickoff_prices(params)
    )


def replay_order_impact(
    spark: SparkSession,
    tables_dir: str,
    leagues: Leagues = None,
    params: EloParams = DEFAULT_ELO,
) -> DataFrame:
    """Measure the rating differences and look-ahead bias from replaying by match ID instead of kick-off time."""
    return diagnostics.replay_order_impact(
        Inputs(spark, tables_dir, leagues).usable_scores(), params
    )
