SELECT league, match_id, home_team, away_team, season, match_no, home_goals, away_goals, result, home_elo, away_elo
FROM season_replay
WHERE season = '2018-2019'
