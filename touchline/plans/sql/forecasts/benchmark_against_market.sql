WITH scores AS (
    SELECT source, model_name, league, match_id, $squared_errors AS brier,
        -ln(greatest(CASE result WHEN 'H' THEN p_home WHEN 'D' THEN p_draw ELSE p_away END, 1e-15)) AS loss
    FROM (
        SELECT 'model' AS source, model_name, league, match_id, p_home, p_draw, p_away FROM prematch_forecasts
        UNION ALL SELECT 'elo', NULL, league, match_id, p_home, p_draw, p_away FROM kickoff_prices
        UNION ALL SELECT 'market', NULL, league, match_id, p_home, p_draw, p_away FROM market_consensus
    ) JOIN usable_matches USING (league, match_id)
)
SELECT model.model_name, league, count(*) AS matches,
    avg(model.brier) AS model_brier, avg(elo.brier) AS elo_brier, avg(market.brier) AS market_brier,
    avg(model.loss) AS model_log_loss, avg(elo.loss) AS elo_log_loss, avg(market.loss) AS market_log_loss
FROM scores AS model JOIN scores AS elo USING (league, match_id) JOIN scores AS market USING (league, match_id)
WHERE model.source = 'model' AND elo.source = 'elo' AND market.source = 'market'
GROUP BY ALL
