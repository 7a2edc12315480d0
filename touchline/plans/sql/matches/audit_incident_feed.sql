WITH marked AS (
    SELECT *, count(DISTINCT incident) OVER (PARTITION BY league, match_id, incident_number) > 1 AS reused
    FROM timed_incidents
    WHERE match_id IS NOT NULL
)
SELECT league, match_id, count(*) AS n_rows, count(*) FILTER (match_minute > 0) AS in_play_rows,
    count(*) - count(DISTINCT (home_team, away_team, event_time, incident, incident_number, match_minute)) AS repeated_rows,
    count(*) - count(event_ts) AS bad_time_rows,
    greatest(max(incident_number)::BIGINT + 1, 0) - count(DISTINCT incident_number) FILTER (incident_number >= 0)
        AS missing_numbers,
    count(DISTINCT incident_number) FILTER (reused) AS reused_numbers,
    count(DISTINCT (home_team, away_team)) FILTER (home_team IS NOT NULL AND away_team IS NOT NULL) AS team_pairs,
    count(*) FILTER (incident = 'Match called off') > 0 AS called_off
FROM marked
GROUP BY league, match_id
