SELECT league, match_id, home_team, away_team, season,
    row_number() OVER (PARTITION BY league ORDER BY season, match_id, home_team, away_team) AS match_no
FROM match_table
