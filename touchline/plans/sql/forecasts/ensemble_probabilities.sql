SELECT *,
    CASE round(greatest(p_home, p_draw, p_away), 9) WHEN round(p_home, 9) THEN 'H' WHEN round(p_draw, 9) THEN 'D' ELSE 'A' END
        AS predicted
FROM (
    SELECT league, match_id, season, result, count(*) AS models, sum(weight * p_home) / sum(weight) AS p_home,
        sum(weight * p_draw) / sum(weight) AS p_draw, sum(weight * p_away) / sum(weight) AS p_away
    FROM prematch_forecasts JOIN model_weights USING (model_name)
    WHERE isfinite(weight) AND weight > 0
    GROUP BY league, match_id, season, result
)
