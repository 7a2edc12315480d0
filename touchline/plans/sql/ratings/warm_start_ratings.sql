WITH played AS (FROM match_table),
steps AS ($steps_by_season),
opening AS (
    SELECT run, coalesce(list(team ORDER BY team) FILTER (team IS NOT NULL), []) AS teams,
        coalesce(list(rating ORDER BY team) FILTER (team IS NOT NULL), []) AS ratings
    FROM (SELECT DISTINCT run FROM steps) LEFT JOIN finite_ratings ON league = run
    GROUP BY run
),
replayed AS MATERIALIZED ($replay_steps),
closing AS (
    SELECT league, unnest(teams) AS team, unnest(ratings) AS last_rating
    FROM (FROM replayed QUALIFY match_no = max(match_no) OVER (PARTITION BY league))
),
seen AS (
    SELECT league, team, arg_min(elo, match_no) AS first_rating, count(*) AS appearances
    FROM (SELECT league, match_no, unnest([home_team, away_team]) AS team, unnest([home_elo, away_elo]) AS elo FROM replayed)
    GROUP BY ALL
)
SELECT league, team, coalesce(listed.rating, first_rating) AS start_rating,
    coalesce(last_rating, listed.rating) AS rating, coalesce(seen.appearances, 0) AS appearances
FROM closing LEFT JOIN seen USING (league, team) FULL JOIN finite_ratings AS listed USING (league, team)
