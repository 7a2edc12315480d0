SELECT league, season, matches, trend.home_win_rate, goals_per_match, count(*) AS teams,
    first(team ORDER BY standing, team) AS leader, max(points) AS leader_points,
    first(team ORDER BY home_won DESC, team) AS best_home_team, first(team ORDER BY away_won DESC, team) AS best_away_team,
    max(win_rate) - min(win_rate) AS win_rate_spread
FROM league_trends AS trend
JOIN team_performance USING (league, season)
JOIN home_away_split USING (league, season, team)
GROUP BY ALL
