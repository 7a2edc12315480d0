WITH played AS (FROM match_table),
steps AS ($steps_by_season)
SELECT * FROM ($replay_from_nothing)
