SELECT league, month(kickoff_ts)::INT AS calendar_month, count(*) AS matches,
    avg((result = 'H')::INT) AS home_win_rate, avg((result = 'D')::INT) AS draw_rate,
    avg((result = 'A')::INT) AS away_win_rate, avg(home_goals + away_goals) AS goals_per_match
FROM match_table
GROUP BY ALL
