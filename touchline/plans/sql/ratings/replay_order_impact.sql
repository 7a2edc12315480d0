WITH played AS (FROM usable_matches),
steps AS ($steps_by_season),
rated AS (SELECT * FROM ($replay_from_nothing)),
by_id AS (
    SELECT *, $squared_errors AS brier, max(kickoff_ts) OVER (PARTITION BY league ORDER BY match_no) > kickoff_ts AS leaky
    FROM ($add_prices)
),
by_time AS (SELECT *, $squared_errors AS brier FROM kickoff_prices)
SELECT league, season, count(*) AS matches, count(*) FILTER (leaky) AS leaky_matches,
    avg(abs(by_id.home_elo - by_time.home_elo) + abs(by_id.away_elo - by_time.away_elo)) / 2 AS mean_rating_shift,
    max(greatest(abs(by_id.home_elo - by_time.home_elo), abs(by_id.away_elo - by_time.away_elo))) AS max_rating_shift,
    avg(by_id.brier) AS id_order_brier, avg(by_time.brier) AS kickoff_order_brier
FROM by_id JOIN by_time USING (league, season, match_id)
GROUP BY league, season
