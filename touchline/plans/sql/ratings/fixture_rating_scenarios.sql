WITH cases AS (
    SELECT fixtures.league, match_id, home.rating AS home_elo, away.rating AS away_elo,
        unnest(['H', 'D', 'A']) AS outcome, unnest([1e0, 0.5e0, 0e0]) AS score,
        1 / (1 + pow(10, (away_elo - home_elo - 80) / 400)) AS e, 0.28e0 * exp(-abs(home_elo - away_elo) / 400) AS d
    FROM fixtures
    JOIN finite_ratings AS home ON home.league = fixtures.league AND home.team = home_team
    JOIN finite_ratings AS away ON away.league = fixtures.league AND away.team = away_team
)
SELECT league, match_id, outcome, home_elo, away_elo, e AS expected_score,
    CASE outcome WHEN 'H' THEN e - d / 2 WHEN 'D' THEN d ELSE 1 - e - d / 2 END AS probability,
    1 / nullif(probability, 0) AS fair_odds,
    home_elo + 30 * (score - e) AS home_elo_after, away_elo - 30 * (score - e) AS away_elo_after
FROM cases
