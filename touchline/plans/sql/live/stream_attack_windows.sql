SELECT league, match_id, window_start, count(*) FILTER (incident[-1] = '1') AS home_attacks,
    count(*) FILTER (incident[-1] = '2') AS away_attacks
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM live_events
    WHERE regexp_full_match(incident, '(GOAL|SHG|SHB|SHW|BLOCKED|CR)[12]')
)
GROUP BY ALL
