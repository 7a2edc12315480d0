SELECT league, match_id, home_team, away_team, event_time, incident, incident_number, match_minute,
    $flag_columns
FROM incidents
