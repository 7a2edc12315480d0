SELECT league, match_id,
    CASE WHEN file_path IS NULL THEN 'kept' WHEN was_stored THEN 'replaced' ELSE 'inserted' END AS merge_action,
    count(*) AS n_rows, count(*) FILTER (incident IN ('GOAL1', 'GOAL2')) AS goal_rows, file_path
FROM merged_incidents
LEFT JOIN (SELECT DISTINCT league, match_id, true AS was_stored FROM incidents) USING (league, match_id)
WHERE match_id IS NOT NULL
GROUP BY ALL
