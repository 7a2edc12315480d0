WITH steps AS MATERIALIZED (
    SELECT league, home_team, away_team, season, result, k_factor, home_advantage, regression_pct,
        dense_rank() OVER (PARTITION BY league ORDER BY kickoff_ts, match_id) AS match_no,
        concat_ws('/', k_factor, home_advantage, regression_pct, league) AS run,
        k_factor AS k, home_advantage AS advantage, regression_pct / 100 AS regression
    FROM usable_matches, unnest([10, 20, 30, 40]) AS ks(k_factor), unnest([0, 40, 80, 120]) AS hs(home_advantage),
        unnest([0, 20, 40]) AS rs(regression_pct)
),
forecast AS (
    SELECT *, 0.28e0 * exp(-abs(home_elo - away_elo) / 400) AS p_draw,
        1 / (1 + pow(10, (away_elo - home_elo - home_advantage) / 400)) - p_draw / 2 AS p_home,
        1 - p_home - p_draw AS p_away
    FROM ($replay_from_nothing)
)
SELECT *,
    row_number() OVER (PARTITION BY league ORDER BY round(brier, 9), k_factor, home_advantage, regression_pct) = 1 AS is_best
FROM (
    SELECT league, k_factor, home_advantage, regression_pct, count(*) AS matches, avg($squared_errors) AS brier
    FROM forecast
    GROUP BY ALL
)
