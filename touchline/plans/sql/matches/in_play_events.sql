SELECT league, match_id, home_team, away_team, event_ts, season, incident, incident_number, match_minute,
    $flag_columns
FROM timed_incidents
WHERE match_minute > 0
