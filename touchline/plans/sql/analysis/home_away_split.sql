SELECT league, season, team,
    count(*) FILTER (side = 'home') AS home_played,
    count(*) FILTER (side = 'home' AND points = 3) AS home_won,
    count(*) FILTER (side = 'home' AND points = 1) AS home_drawn,
    count(*) FILTER (side = 'home' AND points = 0) AS home_lost,
    home_won / nullif(home_played, 0) AS home_win_rate,
    sum(if(side = 'home', goals, 0))::BIGINT AS home_goals_for,
    sum(if(side = 'home', conceded, 0))::BIGINT AS home_goals_against,
    home_goals_for - home_goals_against AS home_goal_diff,
    count(*) FILTER (side = 'away') AS away_played,
    count(*) FILTER (side = 'away' AND points = 3) AS away_won,
    count(*) FILTER (side = 'away' AND points = 1) AS away_drawn,
    count(*) FILTER (side = 'away' AND points = 0) AS away_lost,
    away_won / nullif(away_played, 0) AS away_win_rate,
    sum(if(side = 'away', goals, 0))::BIGINT AS away_goals_for,
    sum(if(side = 'away', conceded, 0))::BIGINT AS away_goals_against,
    away_goals_for - away_goals_against AS away_goal_diff
FROM match_sides
GROUP BY league, season, team
