SELECT league, season, count(*) AS matches,
    avg((result = 'H')::INT) AS home_win_rate, avg((result = 'D')::INT) AS draw_rate,
    avg((result = 'A')::INT) AS away_win_rate, avg(home_goals + away_goals) AS goals_per_match,
    goals_per_match - lag(goals_per_match) OVER (PARTITION BY league ORDER BY season) AS goals_change
FROM match_table
GROUP BY league, season
