SELECT league, match_id, home_team, away_team, season,
    CASE WHEN gone.result IS NULL THEN 'inserted' WHEN come.result IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind,
    gone.home_goals AS old_home_goals, gone.away_goals AS old_away_goals, gone.result AS old_result,
    come.home_goals AS new_home_goals, come.away_goals AS new_away_goals, come.result AS new_result
FROM (FROM match_table EXCEPT FROM merged_matches) AS gone
FULL JOIN (FROM merged_matches EXCEPT FROM match_table) AS come USING (league, match_id, home_team, away_team, season)
