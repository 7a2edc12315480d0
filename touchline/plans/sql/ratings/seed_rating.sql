WITH RECURSIVE newcomers AS (
    SELECT league, team, row_number() OVER (PARTITION BY league ORDER BY min((match_id, turn))) AS join_no
    FROM (SELECT league, match_id, unnest([home_team, away_team]) AS team, unnest([1, 2]) AS turn FROM fixtures)
    ANTI JOIN finite_ratings USING (league, team)
    WHERE team IS NOT NULL
    GROUP BY league, team
),
joined AS (
    SELECT league, NULL::VARCHAR AS team, 0::BIGINT AS join_no, NULL::DOUBLE AS mean_before, NULL::DOUBLE AS rating,
        rated_teams AS size, mean_rating AS mean
    FROM league_mean_rating
    UNION ALL
    SELECT joined.league, newcomers.team, newcomers.join_no, mean, 1500 - 0.85e0 * (mean - 1500) AS seed,
        size + 1, (mean * size + seed) / (size + 1)
    FROM joined JOIN newcomers ON newcomers.league = joined.league AND newcomers.join_no = joined.join_no + 1
)
SELECT league, team, join_no, mean_before, rating FROM joined WHERE join_no > 0
