SELECT league, match_id, incident, goal_ts, quote_id, bookmaker, outcome, book_odds, epoch(quoted_at - goal_ts) AS lag_seconds
FROM (SELECT DISTINCT league, match_id, incident, event_ts AS goal_ts FROM live_events WHERE incident IN ('GOAL1', 'GOAL2'))
JOIN valid_quotes USING (league, match_id)
WHERE quoted_at BETWEEN goal_ts AND goal_ts + INTERVAL 120 SECOND
