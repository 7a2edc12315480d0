WITH means AS (
    SELECT league, match_id, side,
        avg(goals) OVER form AS avg_goals,
        avg(corners) OVER form AS avg_corners,
        avg(shots_on_target) OVER form AS avg_shots_on_target,
        avg(fouls) OVER form AS avg_fouls,
        avg(offsides) OVER form AS avg_offsides,
        avg(penalties) OVER form AS avg_penalties,
        avg(shots_blocked) OVER form AS avg_shots_blocked,
        avg(goal_kicks) OVER form AS avg_goal_kicks,
        avg(shots_off_target) OVER form AS avg_shots_off_target,
        avg(throw_ins) OVER form AS avg_throw_ins,
        avg(shots_woodwork) OVER form AS avg_shots_woodwork
    FROM usable_sides
    WINDOW form AS (PARTITION BY league, team ORDER BY kickoff_ts, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
sides AS (FROM team_form JOIN means USING (league, match_id, side))
SELECT league, match_id, season, priced.kickoff_ts, result, home_elo, away_elo,
    home.form_matches AS home_form_matches, away.form_matches AS away_form_matches,
    home.form_points AS home_form_points, away.form_points AS away_form_points,
    home.form_goal_diff AS home_form_goal_diff, away.form_goal_diff AS away_form_goal_diff,
    home.avg_goals AS home_avg_goals, away.avg_goals AS away_avg_goals,
    home.avg_corners AS home_avg_corners, away.avg_corners AS away_avg_corners,
    home.avg_shots_on_target AS home_avg_shots_on_target, away.avg_shots_on_target AS away_avg_shots_on_target,
    home.avg_fouls AS home_avg_fouls, away.avg_fouls AS away_avg_fouls,
    home.avg_offsides AS home_avg_offsides, away.avg_offsides AS away_avg_offsides,
    home.avg_penalties AS home_avg_penalties, away.avg_penalties AS away_avg_penalties,
    home.avg_shots_blocked AS home_avg_shots_blocked, away.avg_shots_blocked AS away_avg_shots_blocked,
    home.avg_goal_kicks AS home_avg_goal_kicks, away.avg_goal_kicks AS away_avg_goal_kicks,
    home.avg_shots_off_target AS home_avg_shots_off_target, away.avg_shots_off_target AS away_avg_shots_off_target,
    home.avg_throw_ins AS home_avg_throw_ins, away.avg_throw_ins AS away_avg_throw_ins,
    home.avg_shots_woodwork AS home_avg_shots_woodwork, away.avg_shots_woodwork AS away_avg_shots_woodwork
FROM kickoff_prices AS priced JOIN sides AS home USING (league, match_id) JOIN sides AS away USING (league, match_id)
WHERE home.side = 'home' AND away.side = 'away'
