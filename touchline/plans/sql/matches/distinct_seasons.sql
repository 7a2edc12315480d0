SELECT league, season, (rank() OVER (PARTITION BY league ORDER BY min(place)))::INT AS season_no,
    min(match_id) AS first_match_id, count(*) AS matches
FROM (
    SELECT *, row_number() OVER (PARTITION BY league ORDER BY match_id, home_team, away_team, season) AS place
    FROM match_table
)
GROUP BY league, season
