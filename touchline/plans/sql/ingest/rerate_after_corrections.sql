WITH played AS (FROM merged_matches),
steps AS ($steps_by_season),
corrected AS (
    SELECT league, unnest(teams) AS team, unnest(ratings) AS new_rating
    FROM (FROM ($replay_from_nothing) QUALIFY match_no = max(match_no) OVER (PARTITION BY league))
)
SELECT league, team, rating AS old_rating, new_rating, coalesce(abs(new_rating - rating) > 1e-6, true) AS moved
FROM final_ratings FULL JOIN corrected USING (league, team)
