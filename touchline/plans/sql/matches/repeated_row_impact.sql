WITH events AS (SELECT DISTINCT * FROM timed_incidents),
once AS (SELECT *, list_sum(list_value(*COLUMNS('^(home|away)_([^t]|th)'))) AS total FROM ($count_matches)),
given AS (SELECT *, list_sum(list_value(*COLUMNS('^(home|away)_([^t]|th)'))) AS total FROM match_table)
SELECT league, match_id, home_team, away_team, season, (given.total - once.total)::BIGINT AS surplus,
    given.home_goals, given.away_goals, given.result,
    once.home_goals AS distinct_home_goals, once.away_goals AS distinct_away_goals, once.result AS distinct_result
FROM given JOIN once USING (league, match_id, home_team, away_team, season)
WHERE given.total <> once.total
