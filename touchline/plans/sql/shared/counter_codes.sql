-- The counter columns and the incident code that each one counts.
SELECT side || '_' || statistic AS counter_name, stem || suffix AS incident
FROM (VALUES
    ('goals', 'GOAL'),
    ('corners', 'CR'),
    ('shots_on_target', 'SHG'),
    ('fouls', 'F'),
    ('offsides', 'O'),
    ('penalties', 'PEN'),
    ('shots_blocked', 'BLOCKED'),
    ('goal_kicks', 'GK'),
    ('shots_off_target', 'SHB'),
    ('throw_ins', 'TI'),
    ('shots_woodwork', 'SHW')
) AS statistics(statistic, stem),
    (VALUES ('home', '1'), ('away', '2')) AS sides(side, suffix)
