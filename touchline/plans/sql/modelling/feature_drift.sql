WITH cells AS (
    SELECT league, season, is_training, feature, round(x, 6) AS x
    FROM (
        SELECT league, season, kickoff_ts < '2023-08-01' AS is_training, COLUMNS('^(home|away)_')::DOUBLE
        FROM prematch_features
    ) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^(home|away)_')))
), compared AS (
    SELECT league, later.season, feature, is_training, x,
        count(x) FILTER (is_training) OVER rising / nullif(count(x) FILTER (is_training) OVER whole, 0)
        - count(x) FILTER (NOT is_training) OVER rising / nullif(count(x) FILTER (NOT is_training) OVER whole, 0) AS gap
    FROM cells JOIN (SELECT DISTINCT league, season FROM cells WHERE NOT is_training) AS later USING (league)
    WHERE is_training OR cells.season = later.season
    WINDOW whole AS (PARTITION BY league, later.season, feature),
        rising AS (PARTITION BY league, later.season, feature ORDER BY x)
)
SELECT league, season, feature,
    count(x) FILTER (is_training) AS train_values, count(x) FILTER (NOT is_training) AS holdout_values,
    count(*) FILTER (is_training AND x IS NULL) AS train_nulls,
    count(*) FILTER (NOT is_training AND x IS NULL) AS holdout_nulls,
    avg(x) FILTER (is_training) AS train_mean, avg(x) FILTER (NOT is_training) AS holdout_mean, max(abs(gap)) AS distance
FROM compared GROUP BY ALL
