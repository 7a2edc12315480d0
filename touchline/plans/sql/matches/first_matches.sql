SELECT (row_number() OVER (ORDER BY match_id, home_team, away_team, season, league))::INT AS row_no, *
FROM match_table
QUALIFY row_no <= 400
