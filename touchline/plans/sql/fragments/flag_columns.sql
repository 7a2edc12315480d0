-- Fragment: one 0/1 column per counter.
(incident IS NOT DISTINCT FROM 'GOAL1')::INT AS home_goals,
(incident IS NOT DISTINCT FROM 'GOAL2')::INT AS away_goals,
(incident IS NOT DISTINCT FROM 'CR1')::INT AS home_corners,
(incident IS NOT DISTINCT FROM 'CR2')::INT AS away_corners,
(incident IS NOT DISTINCT FROM 'SHG1')::INT AS home_shots_on_target,
(incident IS NOT DISTINCT FROM 'SHG2')::INT AS away_shots_on_target,
(incident IS NOT DISTINCT FROM 'F1')::INT AS home_fouls,
(incident IS NOT DISTINCT FROM 'F2')::INT AS away_fouls,
(incident IS NOT DISTINCT FROM 'O1')::INT AS home_offsides,
(incident IS NOT DISTINCT FROM 'O2')::INT AS away_offsides,
(incident IS NOT DISTINCT FROM 'PEN1')::INT AS home_penalties,
(incident IS NOT DISTINCT FROM 'PEN2')::INT AS away_penalties,
(incident IS NOT DISTINCT FROM 'BLOCKED1')::INT AS home_shots_blocked,
(incident IS NOT DISTINCT FROM 'BLOCKED2')::INT AS away_shots_blocked,
(incident IS NOT DISTINCT FROM 'GK1')::INT AS home_goal_kicks,
(incident IS NOT DISTINCT FROM 'GK2')::INT AS away_goal_kicks,
(incident IS NOT DISTINCT FROM 'SHB1')::INT AS home_shots_off_target,
(incident IS NOT DISTINCT FROM 'SHB2')::INT AS away_shots_off_target,
(incident IS NOT DISTINCT FROM 'TI1')::INT AS home_throw_ins,
(incident IS NOT DISTINCT FROM 'TI2')::INT AS away_throw_ins,
(incident IS NOT DISTINCT FROM 'SHW1')::INT AS home_shots_woodwork,
(incident IS NOT DISTINCT FROM 'SHW2')::INT AS away_shots_woodwork
