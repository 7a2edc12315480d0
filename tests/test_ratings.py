import random
from collections import Counter, defaultdict
from itertools import permutations
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from tests.builders import RESULTS_SCHEMA, make_df, result
from tests.comparing import assert_same_rows
from touchline.functions.elo import DEFAULT_ELO, EloParams
from touchline.operators import (
    diagnostics,
    pooled_replay,
    pricing,
    rating_lists,
    ratings,
)
from touchline.operators.matches import SEASON_ORDER
from touchline.operators.pooled_replay import cut_into_blocks
from touchline.operators.pools import rating_pools
from touchline.operators.rating_fits import fit_pricing_constants
from touchline.operators.replay import snapshot_steps
from touchline.operators.season_ratings import compute_schedule_adjusted_ratings

SCORES = {"H": 1.0, "D": 0.5, "A": 0.0}
TWO_SEASONS = [
    result(1, "2020-2021", "T1", "T2", "H"),
    result(2, "2020-2021", "T2", "T3", "D"),
    result(3, "2020-2021", "T3", "T1", "A"),
    result(4, "2021-2022", "T1", "T4", "D"),
    result(5, "2021-2022", "T2", "T3", "H"),
]
EXPECTED_PRE_MATCH_RATINGS = [
    1500,
    1500,
    1488.394105,
    1500,
    1502.915251,
    1511.605895,
    1523.713643,
    1500,
    1488.383083,
    1487.903274,
]
CUSTOM_ELO_PARAMS = EloParams(
    initial_rating=1000,
    k_factor=45,
    home_advantage=20,
    regression=0.5,
    newcomer_factor=1.0,
)


def reference_expected_score(home_elo, away_elo, home_advantage=80):
    return 1 / (1 + 10 ** ((away_elo - home_elo - home_advantage) / 400))


def collect_pre_match_ratings(spark, rows, league="AAA"):
    rated_df = (
        ratings.with_elo_ratings(make_df(spark, RESULTS_SCHEMA, rows))
        .filter(col("league") == league)
        .orderBy("match_no")
    )
    return [
        rating for row in rated_df.collect() for rating in (row.home_elo, row.away_elo)
    ]


def collect_final_ratings(spark, rows):
    return {
        row.team: row.rating
        for row in ratings.final_ratings(make_df(spark, RESULTS_SCHEMA, rows)).collect()
    }


def test_two_season_ratings_match_hand_computed_values(spark):
    assert collect_pre_match_ratings(spark, TWO_SEASONS) == pytest.approx(
        EXPECTED_PRE_MATCH_RATINGS, abs=1e-6
    )
    expected = {
        "T1": 1519.364390,
        "T2": 1499.969330,
        "T3": 1476.317027,
        "T4": 1504.349253,
    }
    assert collect_final_ratings(spark, TWO_SEASONS) == pytest.approx(
        expected, abs=1e-6
    )


def test_season_regression_applies_to_inactive_teams(spark):
    actual = collect_final_ratings(spark, TWO_SEASONS[:4])
    assert (actual["T2"], actual["T3"]) == pytest.approx(
        (1488.383083, 1487.903274), abs=1e-6
    )


def test_season_gaps_and_lower_ids_in_later_season_do_not_affect_ratings(spark):
    later_season_rows = [
        {**row, "season": "2024-2025", "match_id": row["match_id"] - 9}
        for row in TWO_SEASONS[3:]
    ]
    assert collect_pre_match_ratings(
        spark, later_season_rows + TWO_SEASONS[:3]
    ) == pytest.approx(EXPECTED_PRE_MATCH_RATINGS, abs=1e-6)


def test_state_persists_across_batches_and_resets_per_league(spark, configure):
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rows = TWO_SEASONS + [{**row, "league": "BBB"} for row in reversed(TWO_SEASONS)]
    for league in ("AAA", "BBB"):
        assert collect_pre_match_ratings(spark, rows, league) == pytest.approx(
            EXPECTED_PRE_MATCH_RATINGS, abs=1e-6
        )


def test_self_play_keeps_away_update_and_shifts_next_seed_rating(spark):
    rows = [
        result(1, "2020-2021", "T1", "T1", "H"),
        result(2, "2020-2021", "T1", "T2", "D"),
    ]
    assert collect_pre_match_ratings(spark, rows)[2:] == pytest.approx(
        [1488.394105, 1500 + 0.85 * 11.605895], abs=1e-6
    )


def test_replay_handles_extreme_imported_rating(spark):
    initial_ratings_df = make_df(
        spark, "imported_ratings", [("AAA", "T1", 1500.0), ("AAA", "T2", 1e9)]
    )
    actual_df = ratings.warm_start_ratings(
        make_df(spark, RESULTS_SCHEMA, TWO_SEASONS[:1]),
        initial_ratings_df,
        EloParams(regression=0),
    )
    assert {row.team: row.rating for row in actual_df.collect()} == {
        "T1": 1530.0,
        "T2": 1e9 - 30,
    }


def make_shuffled_divisions(self_play):
    """Generate results for two large leagues and a small one, randomly reassigning divisions each season."""
    rng, rows = random.Random(5), []
    for league, years, matches_per_season in [
        ("BIG", (2019, 2020, 2023), 30),
        ("LATE", (2020,), 25),
        ("TINY", (2019,), 4),
    ]:
        for year in years:
            teams = rng.sample([f"T{n}" for n in range(16)], 12)
            for _ in range(matches_per_season):
                home, away = rng.sample(teams[rng.randrange(3) :: 3], 2)
                away = home if rng.random() < self_play else away
                rows.append(
                    result(
                        len(rows),
                        f"{year}-{year + 1}",
                        home,
                        away,
                        rng.choice("HDA"),
                        league,
                    )
                )
    return rows


@pytest.mark.parametrize("params", [DEFAULT_ELO, CUSTOM_ELO_PARAMS])
def test_pooled_replay_matches_single_task_replay(spark, limit_groups, params):
    matches_df = make_df(spark, RESULTS_SCHEMA, make_shuffled_divisions(self_play=0.15))
    expected = ratings.with_elo_ratings(matches_df, params).toArrow()
    limit_groups(2)
    assert_same_rows(ratings.with_elo_ratings(matches_df, params), expected)


def test_league_just_over_group_limit_is_replayed_by_division(
    spark, limit_groups, monkeypatch
):
    rows = [
        result(n, "2020-2021", *pair, "H")
        for n, pair in enumerate(["AB", "XY", "BA", "YX", "AB"])
    ]
    rows_at_limit = [{**row, "league": "BBB"} for row in rows[:4]]
    matches_df = make_df(spark, RESULTS_SCHEMA, rows + rows_at_limit)
    block_sizes = Counter()
    expected = ratings.with_elo_ratings(matches_df).toArrow()

    def record_block_sizes(*args):
        blocks_df = cut_into_blocks(*args)
        block_sizes.update(
            (row.league, row.pool, row.block) for row in blocks_df.collect()
        )
        return blocks_df

    monkeypatch.setattr(pooled_replay, "cut_into_blocks", record_block_sizes)
    limit_groups(4)
    assert_same_rows(ratings.with_elo_ratings(matches_df), expected)
    assert block_sizes == {("AAA", "A", 0): 3, ("AAA", "X", 0): 2}


def test_splitting_connected_season_into_bounded_blocks_preserves_ratings(
    spark, limit_groups
):
    rng = random.Random(8)
    teams = ["Hot"] * 4 + list("ABCDEFGH")
    rows = [
        result(n, "2020-2021", *rng.choices(teams, k=2), rng.choice("HDA"))
        for n in range(55)
    ]
    matches_df = make_df(spark, RESULTS_SCHEMA, rows)
    initial_ratings_df = make_df(
        spark,
        "imported_ratings",
        [("AAA", "A", 1800.0), *(("IDLE", f"T{n}", 1400.0 + n) for n in range(12))],
    )

    def replay():
        return (
            ratings.with_elo_ratings(matches_df).toArrow(),
            ratings.warm_start_ratings(matches_df, initial_ratings_df).toArrow(),
        )

    expected_tables = replay()
    block_sizes = (
        cut_into_blocks(matches_df, SEASON_ORDER, 10).groupBy("block").count().collect()
    )
    assert max(row["count"] for row in block_sizes) == 10
    limit_groups(1)
    for actual, expected in zip(replay(), expected_tables):
        assert_same_rows(actual, expected)


def test_pooled_replay_preserves_candidate_scores(spark, limit_groups):
    matches_df = make_df(spark, RESULTS_SCHEMA, make_shuffled_divisions(self_play=0))
    expected = ratings.score_candidates(
        matches_df, [DEFAULT_ELO, CUSTOM_ELO_PARAMS]
    ).toArrow()
    limit_groups(8)
    assert_same_rows(
        ratings.score_candidates(matches_df, [DEFAULT_ELO, CUSTOM_ELO_PARAMS]), expected
    )


def test_candidates_share_one_replay_that_skips_converged_blocks(
    spark, limit_groups, monkeypatch
):
    rng, replayed_blocks = random.Random(1), []
    rows = [
        result(n, "2020-2021", *rng.sample("ABC", 2), rng.choice("HDA"))
        for n in range(39)
    ]
    matches_df = make_df(spark, RESULTS_SCHEMA, rows)
    candidates = [EloParams(k_factor=k) for k in range(10, 46)]
    expected = ratings.score_candidates(matches_df, candidates).toArrow()

    def record_replayed_blocks(steps_df, *args):
        replayed_blocks.append(sorted({row.block for row in steps_df.collect()}))
        return snapshot_steps(steps_df, *args)

    monkeypatch.setattr(pooled_replay, "snapshot_steps", record_replayed_blocks)
    limit_groups(1)
    assert_same_rows(ratings.score_candidates(matches_df, candidates), expected)
    assert replayed_blocks == [[0, 1, 2], [1, 2, 3], [2, 3], [3], [0, 1, 2, 3]]


def test_ratings_average_1500_without_self_play(spark):
    ratings_df = ratings.final_ratings(
        make_df(spark, RESULTS_SCHEMA, make_shuffled_divisions(self_play=0))
    )
    assert [
        row[1] for row in ratings_df.groupBy("league").avg("rating").collect()
    ] == pytest.approx([1500] * 3, abs=1e-9)


def test_regression_and_seeding_with_non_default_league_mean(spark):
    ratings_df = make_df(
        spark,
        "imported_ratings",
        [("AAA", "T1", 1600.0), ("AAA", "T2", 1500.0), ("AAA", "T3", float("nan"))],
    )
    fixtures_df = make_df(
        spark,
        "fixtures",
        [
            ("AAA", 2, "T1", "New", None),
            ("AAA", 1, "T3", None, None),
            ("BBB", 3, "T1", "T1", None),
        ],
    )
    means = rating_lists.compute_league_mean_rating(ratings_df, fixtures_df).collect()
    assert sorted(map(tuple, means)) == [("AAA", 2, 1550.0), ("BBB", 0, 1500.0)]
    assert sorted(
        row.regressed_rating
        for row in rating_lists.apply_season_regression(ratings_df).collect()
    ) == [1510, 1590]
    seed_ratings = {
        (row.league, row.team): row.rating
        for row in rating_lists.seed_rating(ratings_df, fixtures_df).collect()
    }
    assert seed_ratings == pytest.approx(
        {("AAA", "T3"): 1457.5, ("AAA", "New"): 1483.708333, ("BBB", "T1"): 1500},
        abs=1e-6,
    )


def test_raises_when_probabilities_do_not_sum_to_one(spark):
    invalid_df = spark.range(1).selectExpr(
        "'AAA' AS league",
        "id AS match_id",
        "0.5D AS p_home",
        "0.5D AS p_draw",
        "id + 0.5D AS p_away",
    )
    with pytest.raises(Exception, match="AAA match 0 do not sum to 1"):
        pricing.validate_probability_sum(invalid_df).collect()


def test_histogram_edges_and_constant_groups(spark):
    schema = {
        "league": "string",
        "season": "string",
        "home_elo": "double",
        "away_elo": "double",
    }
    rated_df = make_df(
        spark,
        schema,
        [("AAA", "s", elo, 1500.0) for elo in (1400.0, 1405.0, 1410.0, 1555.0, 1700.0)],
    )
    bins = diagnostics.rating_histogram(rated_df).collect()
    assert len(bins) == 60
    non_empty_bins = {(row.side, row.bin): row.n for row in bins if row.n}
    assert non_empty_bins == {
        ("home", 0): 2,
        ("home", 1): 1,
        ("home", 15): 1,
        ("home", 29): 1,
        ("away", 15): 5,
    }
    assert min(row.bin_lo for row in bins if row.side == "away") == 1499.5


def test_fitted_home_advantage_gives_zero_total_residual_or_is_clamped(spark):
    schema = {
        "league": "string",
        "home_elo": "double",
        "away_elo": "double",
        "result": "string",
    }
    mixed_rows = [
        ("MIXED", 1500.0 + 90 * n, 1900.0, outcome)
        for n, outcome in enumerate("AADHHDHHH")
    ]
    rated_df = make_df(
        spark,
        schema,
        mixed_rows + [("HOME", 1500.0, 1500.0, "H"), ("AWAY", 1500.0, 1500.0, "A")],
    )
    home_advantages = {
        row.league: row.home_advantage
        for row in fit_pricing_constants(rated_df).collect()
    }
    assert (home_advantages["HOME"], home_advantages["AWAY"]) == (400, -400)
    assert sum(
        reference_expected_score(h, a, home_advantages["MIXED"]) - SCORES[r]
        for _, h, a, r in mixed_rows
    ) == pytest.approx(0, abs=1e-11)


@pytest.mark.parametrize("limit", [1_000_000, 10], ids=["in_tasks", "with_joins"])
def test_schedule_adjusted_ratings_converge_to_fixed_point(spark, limit_groups, limit):
    rows = make_shuffled_divisions(self_play=0) + [
        result(1000 + n, "2019-2020", "X", "Y", "H", "DUEL") for n in range(3000)
    ]
    skewed_pairs = [
        pair
        for pair in permutations("ABCDE", 2)
        for _ in range(12 if "A" in pair else 3)
    ]
    rows += [
        result(n, "2019-2020", home, away, "H" if home < away else "D", "BUSY")
        for n, (home, away) in enumerate(skewed_pairs)
    ]
    limit_groups(limit)
    rating_rows = compute_schedule_adjusted_ratings(
        make_df(spark, RESULTS_SCHEMA, rows)
    ).collect()
    rating_by_team = {
        (row.league, row.season, row.team): row.rating for row in rating_rows
    }

    residual_sums = defaultdict(float)
    match_counts = Counter()
    for match in rows:
        home, away = (
            (match["league"], match["season"], match[side])
            for side in ("home_team", "away_team")
        )
        residual = SCORES[match["result"]] - reference_expected_score(
            rating_by_team[home], rating_by_team[away]
        )
        residual_sums[home] += residual
        residual_sums[away] -= residual
        match_counts.update([home, away])
    assert rating_by_team == pytest.approx(
        {team: 1500 + 30 * total for team, total in residual_sums.items()}, abs=1e-5
    )
    assert {
        (row.league, row.season, row.team): row.played for row in rating_rows
    } == match_counts
    assert fmean(rating_by_team.values()) == pytest.approx(1500, abs=1e-5)


@pytest.mark.parametrize("limit", [1_000_000, 3], ids=["in_tasks", "with_joins"])
def test_pools_are_connected_components_regardless_of_path_length(
    spark, limit_groups, limit
):
    chain = random.Random(2).sample([f"C{n:03}" for n in range(150)], 150)
    pairs = [
        *zip(chain, chain[1:]),
        *(("Hub", f"Spoke {n}") for n in range(20)),
        ("Hub", "Spoke 0"),
        ("Solo", "Solo"),
    ]
    rows = [
        result(n, "2020-2021", home, away, "D") for n, (home, away) in enumerate(pairs)
    ]
    limit_groups(limit)
    actual = rating_pools(
        make_df(
            spark,
            RESULTS_SCHEMA,
            rows + [result(1, "2020-2021", "Hub", "C000", "D", "BBB")],
        )
    ).collect()
    pool_sizes = Counter(
        (row.league, row.pool_name, row.pool_teams, row.pool_matches) for row in actual
    )
    assert pool_sizes == {
        ("AAA", "C000", 150, 149): 150,
        ("AAA", "Hub", 21, 21): 21,
        ("AAA", "Solo", 1, 1): 1,
        ("BBB", "C000", 2, 1): 2,
    }
