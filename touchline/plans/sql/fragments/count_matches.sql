-- Fragment: the match table of the caller's `events`.
SELECT *, CASE sign(home_goals - away_goals) WHEN 1 THEN 'H' WHEN -1 THEN 'A' ELSE 'D' END AS result
FROM (
    SELECT league, match_id, home_team, away_team, season, min(event_ts) AS kickoff_ts,
        count(*) FILTER (incident = 'GOAL1') AS home_goals,
        count(*) FILTER (incident = 'GOAL2') AS away_goals,
        count(*) FILTER (incident = 'CR1') AS home_corners,
        count(*) FILTER (incident = 'CR2') AS away_corners,
        count(*) FILTER (incident = 'SHG1') AS home_shots_on_target,
        count(*) FILTER (incident = 'SHG2') AS away_shots_on_target,
        count(*) FILTER (incident = 'F1') AS home_fouls,
        count(*) FILTER (incident = 'F2') AS away_fouls,
        count(*) FILTER (incident = 'O1') AS home_offsides,
        count(*) FILTER (incident = 'O2') AS away_offsides,
        count(*) FILTER (incident = 'PEN1') AS home_penalties,
        count(*) FILTER (incident = 'PEN2') AS away_penalties,
        count(*) FILTER (incident = 'BLOCKED1') AS home_shots_blocked,
        count(*) FILTER (incident = 'BLOCKED2') AS away_shots_blocked,
        count(*) FILTER (incident = 'GK1') AS home_goal_kicks,
        count(*) FILTER (incident = 'GK2') AS away_goal_kicks,
        count(*) FILTER (incident = 'SHB1') AS home_shots_off_target,
        count(*) FILTER (incident = 'SHB2') AS away_shots_off_target,
        count(*) FILTER (incident = 'TI1') AS home_throw_ins,
        count(*) FILTER (incident = 'TI2') AS away_throw_ins,
        count(*) FILTER (incident = 'SHW1') AS home_shots_woodwork,
        count(*) FILTER (incident = 'SHW2') AS away_shots_woodwork
    FROM events
    WHERE match_minute > 0 AND match_id IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
        AND event_ts IS NOT NULL
    GROUP BY ALL
)
