WITH spells AS (
    SELECT league, match_id, incident, least(60, coalesce(epoch(lead(event_ts) OVER in_order - event_ts), 0)) AS held
    FROM match_events
    WHERE regexp_full_match(incident, '(BUILDUP|PRESS|BOX)[12]')
    WINDOW in_order AS (PARTITION BY league, match_id ORDER BY event_ts, incident_number NULLS LAST, incident[-1])
    UNION ALL
    SELECT league, match_id, incident, 0 FROM match_events WHERE incident IN ('PHYSIO1', 'PHYSIO2')
)
SELECT league, match_id, sum(if(incident[-1] = '1', held, 0))::BIGINT AS home_seconds,
    sum(if(incident[-1] = '2', held, 0))::BIGINT AS away_seconds,
    home_seconds / nullif(home_seconds + away_seconds, 0) AS home_possession,
    count(*) FILTER (incident = 'PHYSIO1') AS home_injuries, count(*) FILTER (incident = 'PHYSIO2') AS away_injuries
FROM usable_matches LEFT JOIN spells USING (league, match_id)
GROUP BY league, match_id
