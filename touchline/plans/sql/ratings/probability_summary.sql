SELECT league, measure, count(*) AS n, avg(p) AS mean_value,
    CASE WHEN stddev_samp(p) < 1e-12 THEN 0 ELSE stddev_samp(p) END AS std_value, min(p) AS min_value,
    quantile_cont(p, 0.25) AS q25, quantile_cont(p, 0.5) AS q50, quantile_cont(p, 0.75) AS q75,
    max(p) AS max_value, count(*) FILTER (p < 0) AS negatives
FROM (
    SELECT league, unnest(['p_home', 'p_draw', 'p_away', 'total']) AS measure,
        unnest([p_home, p_draw, p_away, p_home + p_draw + p_away]) AS p
    FROM priced_matches
)
GROUP BY league, measure
