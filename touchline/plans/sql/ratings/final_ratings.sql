WITH closing AS (
    SELECT league, unnest(teams) AS team, unnest(ratings) AS rating
    FROM (FROM season_replay QUALIFY match_no = max(match_no) OVER (PARTITION BY league))
)
SELECT league, team, rating, count(*) AS appearances, max(season) AS last_season,
    rank() OVER (PARTITION BY league ORDER BY round(rating, 6) DESC) AS rating_rank
FROM closing JOIN match_sides USING (league, team)
GROUP BY league, team, rating
