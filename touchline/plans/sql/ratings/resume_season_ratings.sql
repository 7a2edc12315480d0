WITH closing AS (
    SELECT league, season, unnest(teams) AS team, unnest(ratings) AS rating
    FROM (FROM season_replay QUALIFY match_no = max(match_no) OVER (PARTITION BY league, season))
)
SELECT league, season, team, rating, count(side) AS appearances
FROM closing LEFT JOIN match_sides USING (league, season, team)
GROUP BY ALL
