WITH goals AS (
    SELECT league, match_id, match_minute, if(incident = 'GOAL1', 1, -1) AS step,
        row_number() OVER in_order AS goal_no, sum(step) OVER in_order AS margin
    FROM match_events
    WHERE incident IN ('GOAL1', 'GOAL2')
    WINDOW in_order AS (
        PARTITION BY league, match_id ORDER BY match_minute, event_ts, incident_number NULLS LAST, incident
        ROWS UNBOUNDED PRECEDING
    )
)
SELECT league, match_id, CASE arg_min(step, goal_no) WHEN 1 THEN 'home' WHEN -1 THEN 'away' END AS first_scorer,
    arg_min(match_minute, goal_no) AS first_goal_minute,
    coalesce(sum(step) FILTER (match_minute <= 45), 0)::BIGINT AS half_time_lead,
    greatest(max(margin), 0)::BIGINT AS max_home_lead, greatest(-min(margin), 0)::BIGINT AS max_away_lead,
    count(*) FILTER (margin = 0) AS equalisers,
    CASE result WHEN 'H' THEN max_away_lead > 0 WHEN 'A' THEN max_home_lead > 0 ELSE false END AS comeback
FROM usable_matches LEFT JOIN goals USING (league, match_id)
GROUP BY league, match_id, result
