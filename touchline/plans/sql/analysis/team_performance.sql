SELECT *, rank() OVER (PARTITION BY league, season ORDER BY points DESC, goal_diff DESC, goals_for DESC) AS standing
FROM (
    SELECT league, season, team, count(*) AS played, count(*) FILTER (goals > conceded) AS won,
        count(*) FILTER (goals = conceded) AS drawn, count(*) FILTER (goals < conceded) AS lost, won / played AS win_rate,
        sum(goals)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against, goals_for - goals_against AS goal_diff,
        3 * won + drawn AS points
    FROM match_sides
    GROUP BY league, season, team
)
