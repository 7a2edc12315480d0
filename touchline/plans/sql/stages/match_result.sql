SELECT league, match_id, home_team, away_team, season, home_goals, away_goals, result FROM match_table
