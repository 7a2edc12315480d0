SELECT model_name, league, match_id, season, result, forecast_id, p_home, p_draw, p_away,
    CASE greatest(p_home, p_draw, p_away) WHEN p_home THEN 'H' WHEN p_draw THEN 'D' ELSE 'A' END AS predicted
FROM forecasts JOIN usable_matches USING (league, match_id)
WHERE issued_at < kickoff_ts AND p_home BETWEEN 0 AND 1 AND p_draw BETWEEN 0 AND 1 AND p_away BETWEEN 0 AND 1
    AND abs(p_home + p_draw + p_away - 1) <= 1e-6
QUALIFY row_number() OVER (PARTITION BY model_name, league, match_id ORDER BY issued_at DESC, forecast_id DESC) = 1
