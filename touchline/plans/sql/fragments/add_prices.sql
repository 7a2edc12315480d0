-- Fragment: the caller's `rated` rows with probabilities and fair odds.
SELECT * EXCLUDE (expected, draw), expected - draw / 2 AS p_home, draw AS p_draw, 1 - p_home - p_draw AS p_away,
    1 / nullif(p_home, 0) AS odds_home, 1 / nullif(p_draw, 0) AS odds_draw, 1 / nullif(p_away, 0) AS odds_away
FROM (
    SELECT *, 1 / (1 + pow(10, (away_elo - home_elo - 80) / 400)) AS expected,
        0.28e0 * exp(-abs(home_elo - away_elo) / 400) AS draw
    FROM rated
)
