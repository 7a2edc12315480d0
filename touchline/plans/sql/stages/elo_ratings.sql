SELECT league, match_id, home_team, away_team, season, kickoff_ts, result, match_no, home_elo, away_elo
FROM season_replay
