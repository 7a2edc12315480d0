SELECT league, count(rating) AS rated_teams, coalesce(avg(rating), 1500) AS mean_rating
FROM (SELECT league FROM imported_ratings UNION SELECT league FROM fixtures) LEFT JOIN finite_ratings USING (league)
GROUP BY league
