WITH moments AS (
    SELECT league, match_id, event_ts, count(*) AS n,
        event_ts > lag(event_ts) OVER (PARTITION BY league, match_id ORDER BY event_ts) + INTERVAL 20 MINUTE AS after_gap
    FROM live_events
    GROUP BY league, match_id, event_ts
)
SELECT league, match_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, sum(n)::BIGINT AS n_rows
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY league, match_id ORDER BY event_ts) AS gaps FROM moments)
GROUP BY league, match_id, gaps
