SELECT league, match_id, home_team, away_team, event_time, incident, incident_number, match_minute
FROM incidents
WHERE match_minute > 0
