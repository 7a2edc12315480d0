SELECT * FROM timed_incidents WHERE match_minute > 0 AND match_id IS NOT NULL AND event_ts IS NOT NULL
