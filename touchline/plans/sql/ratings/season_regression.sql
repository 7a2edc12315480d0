SELECT *, league_mean + 0.8e0 * (rating - league_mean) AS regressed_rating
FROM (SELECT *, avg(rating) OVER (PARTITION BY league) AS league_mean FROM finite_ratings)
