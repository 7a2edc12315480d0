SELECT league, match_id, home_team, away_team, event_time, incident, incident_number, match_minute, event_ts
FROM timed_incidents
