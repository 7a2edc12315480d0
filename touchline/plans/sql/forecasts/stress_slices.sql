WITH slices AS (
    SELECT league, match_id, 'all' AS slice_name FROM usable_matches
    UNION SELECT league, match_id, 'close' FROM kickoff_prices WHERE round(abs(home_elo - away_elo), 6) < 50
    UNION SELECT league, match_id, 'lopsided' FROM kickoff_prices WHERE round(abs(home_elo - away_elo), 6) >= 150
    UNION SELECT league, match_id, 'little_history' FROM team_form WHERE form_matches < 5
    UNION SELECT league, match_id, 'early_season' FROM schedule_context WHERE season_played < 3
)
SELECT model_name, slice_name, count(*) AS matches, avg((predicted = result)::INT) AS accuracy, avg($squared_errors) AS brier
FROM prematch_forecasts JOIN slices USING (league, match_id)
GROUP BY ALL
