SELECT league, feature_name, count(x) AS n, avg(x) AS mean_value,
    CASE WHEN max(x) - min(x) >= 1e-9 AND count(DISTINCT score) FILTER (x IS NOT NULL) > 1 THEN corr(x, score) END AS correlation
FROM (
    SELECT league, CASE result WHEN 'H' THEN 1e0 WHEN 'D' THEN 0.5e0 ELSE 0e0 END AS score, COLUMNS('^(home|away)_')::DOUBLE
    FROM prematch_features
) UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS('^(home|away)_')))
GROUP BY league, feature_name
