"""Convert ratings to outcome probabilities and fair odds for past matches and upcoming fixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    avg,
    coalesce,
    col,
    format_string,
    lit,
    when,
)

from touchline.functions import elo
from touchline.functions.elo import DEFAULT_ELO, EloParams
from touchline.functions.incidents import SIDES
from touchline.functions.outcomes import (
    FAIR_ODDS,
    PROBABILITIES,
    explode_outcomes,
    select_by_outcome,
    probability_columns,
)
from touchline.functions.time import season_label
from touchline.operators.matches import KICKOFF_ORDER, MATCH_ID, RESULT_COLUMNS, TEAMS
from touchline.operators.rating_lists import filter_finite_ratings
from touchline.operators.ratings import (
    with_elo_ratings,
    get_latest_ratings,
    compute_season_end_ratings,
)
from touchline.operators.skew import skew_aware_join
from touchline.session import materialize

SUM_TOLERANCE = 1e-9


def with_probabilities(rated: DataFrame, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Add ``p_home``, ``p_draw`` and ``p_away`` from ``home_elo`` and ``away_elo``."""
    probabilities = elo.outcome_probabilities(col("home_elo"), col("away_elo"), params)
    return rated.withColumns(dict(zip(PROBABILITIES, probabilities)))


def with_fair_odds(df: DataFrame) -> DataFrame:
    """Add ``odds_home``, ``odds_draw`` and ``odds_away`` from the three probabilities."""
    return df.withColumns(
        dict(zip(FAIR_ODDS, map(elo.fair_odds, probability_columns())))
    )


def validate_probability_sum(priced: DataFrame) -> DataFrame:
    """Return rows unchanged, failing the job on the first row whose probabilities do not sum to 1."""
    p_home, p_draw, p_away = probability_columns()
    message = format_string("Probabilities of %s match %d do not sum to 1", *MATCH_ID)
    return priced.filter(
        assert_true(
            F.abs(p_home + p_draw + p_away - 1) <= SUM_TOLERANCE, message
        ).isNull()
    )


def priced_matches(matches: DataFrame, params: EloParams = DEFAULT_ELO) -> DataFrame:
    """Add pre-match ratings, probabilities and odds, replaying in season and match id order."""
    return with_fair_odds(
        validate_probability_sum(
            with_probabilities(with_elo_ratings(matches, params), params)
        )
    )


def kickoff_prices(
    usable_matches: DataFrame, params: EloParams = DEFAULT_ELO
) -> DataFrame:
    """Rate and price usable matches in kickoff order to avoid look-ahead bias."""
    rated = with_elo_ratings(
        usable_matches.select(*RESULT_COLUMNS), params, KICKOFF_ORDER
    )
    return with_fair_odds(with_probabilities(rated, params))


def _with_team_ratings(fixtures: DataFrame, ratings: DataFrame, how: str) -> DataFrame:
    for side in SIDES:
        side_ratings = ratings.select(
            "league",
            col("team").alias(f"{side}_team"),
            col("rating").alias(f"{side}_elo"),
        )
        fixtures = skew_aware_join(
            fixtures, side_ratings, ["league", f"{side}_team"], how
        )
    return fixtures


def compute_current_ratings(
    usable_matches: DataFrame, params: EloParams = DEFAULT_ELO
) -> DataFrame:
    """Replay matches in kickoff order and return each team's latest rating and its league's latest season."""
    return get_latest_ratings(
        compute_season_end_ratings(usable_matches, params, KICKOFF_ORDER)
    )


def price_fixtures(
    fixtures: DataFrame, usable_matches: DataFrame, params: EloParams = DEFAULT_ELO
) -> DataFrame:
    """Price fixtures with non-null teams and scheduled time from their league's match history."""
    return price_from_ratings(
        fixtures, materialize(compute_current_ratings(usable_matches, params)), params
    )


def price_from_ratings(
    fixtures: DataFrame, ratings: DataFrame, params: EloParams = DEFAULT_ELO
) -> DataFrame:
    """Price fixtures with non-null teams and scheduled time from stored ``compute_current_ratings`` output.

    Ratings regress to the mean once if the fixture is in a later season than the league's last match,
    and unrated teams get the newcomer rating. Each fixture is priced independently.
    """
    league_stats = ratings.groupBy("league").agg(
        avg("rating").alias("mean"), F.max("league_season").alias("league_season")
    )
    valid_fixtures = fixtures.dropna(subset=[*TEAMS, "scheduled_at"]).withColumn(
        "season", season_label(col("scheduled_at"))
    )
    rated = _with_team_ratings(
        skew_aware_join(valid_fixtures, league_stats, ["league"], "left"),
        ratings,
        "left",
    )

    league_mean = coalesce("mean", lit(float(params.initial_rating)))
    adjusted_ratings = [
        when(col(name).isNull(), elo.newcomer_rating(league_mean, params))
        .when(
            col("season") > col("league_season"),
            elo.regress_to_mean(col(name), league_mean, params),
        )
        .otherwise(col(name))
        .alias(name)
        for name in ("home_elo", "away_elo")
    ]
    rated = rated.select(*MATCH_ID, *TEAMS, "scheduled_at", "season", *adjusted_ratings)
    return with_fair_odds(with_probabilities(rated, params))


def build_fixture_rating_scenarios(
    fixtures: DataFrame, ratings: DataFrame, params: EloParams = DEFAULT_ELO
) -> DataFrame:
    """Explode each fixture between rated teams into its three outcomes, with odds and post-match ratings."""
    home_elo = col("home_elo")
    away_elo = col("away_elo")
    outcome = col("outcome")
    return (
        _with_team_ratings(fixtures, filter_finite_ratings(ratings), "inner")
        .select(*MATCH_ID, explode_outcomes(), home_elo, away_elo)
        .withColumn(
            "expected_score",
            elo.expected_score(home_elo, away_elo, params.home_advantage),
        )
        .withColumn(
            "probability",
            select_by_outcome(
                outcome, elo.outcome_probabilities(home_elo, away_elo, params)
            ),
        )
        .withColumn("fair_odds", elo.fair_odds(col("probability")))
        .withColumns(elo.elo_update(home_elo, away_elo, outcome, params))
    )
