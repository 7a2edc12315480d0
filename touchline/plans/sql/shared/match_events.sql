SELECT * FROM live_events WHERE home_team IS NOT NULL AND away_team IS NOT NULL
