-- Each match from the view of each of its teams.
SELECT league, match_id, season, kickoff_ts, 'home' AS side, home_team AS team, away_team AS opponent,
    away_goals AS conceded, CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points,
    away_goals + away_shots_on_target + away_shots_off_target + away_shots_blocked + away_shots_woodwork AS shots_faced,
    COLUMNS('^home_([^t].*|throw_ins)') AS '\1'
FROM match_table
UNION ALL
SELECT league, match_id, season, kickoff_ts, 'away' AS side, away_team AS team, home_team AS opponent,
    home_goals AS conceded, CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points,
    home_goals + home_shots_on_target + home_shots_off_target + home_shots_blocked + home_shots_woodwork AS shots_faced,
    COLUMNS('^away_([^t].*|throw_ins)') AS '\1'
FROM match_table
