WITH cases AS (
    SELECT *, unnest(range(20, 91, 5))::INT AS threshold_pct
    FROM (
        SELECT model_name, result, unnest(['H', 'D', 'A']) AS outcome, round(100 * unnest([p_home, p_draw, p_away]), 9) AS pct
        FROM prematch_forecasts
    )
),
curve AS (
    SELECT model_name, outcome, threshold_pct, count(*) FILTER (pct >= threshold_pct) AS flagged,
        count(*) FILTER (pct >= threshold_pct AND result = outcome) AS hits, hits / nullif(flagged, 0) AS class_precision,
        hits / nullif(count(*) FILTER (result = outcome), 0) AS class_recall, 2 * hits - flagged AS net_gain
    FROM cases
    GROUP BY model_name, outcome, threshold_pct
)
SELECT *, row_number() OVER (PARTITION BY model_name, outcome ORDER BY net_gain DESC, threshold_pct DESC) = 1 AS is_best
FROM curve
