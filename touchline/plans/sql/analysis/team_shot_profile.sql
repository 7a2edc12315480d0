SELECT league, season, team, count(*) AS played,
    sum(goals + shots_on_target + shots_off_target + shots_blocked + shots_woodwork)::BIGINT AS shots_for,
    sum(shots_faced)::BIGINT AS shots_against, shots_for / nullif(shots_for + shots_against, 0) AS shot_share,
    sum(goals) / nullif(shots_for, 0) AS conversion_rate, avg(corners) AS corners_per_match, avg(fouls) AS fouls_per_match
FROM match_sides
GROUP BY league, season, team
