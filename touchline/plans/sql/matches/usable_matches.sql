SELECT * FROM match_table
QUALIFY count(*) OVER (PARTITION BY league, match_id) = 1 AND home_team <> away_team
