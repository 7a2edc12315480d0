SELECT league, match_id, side, team, kickoff_ts, count(*) OVER form AS form_matches,
    coalesce(sum(points) OVER form, 0)::BIGINT AS form_points,
    coalesce(sum(goals - conceded) OVER form, 0)::BIGINT AS form_goal_diff
FROM usable_sides
WINDOW form AS (PARTITION BY league, team ORDER BY kickoff_ts, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
