WITH stated AS (
    SELECT quote_id, league, match_id, bookmaker, outcome, quoted_at, book_odds, match.season,
        max(match_minute) FILTER (event_ts <= quoted_at) AS match_minute,
        count(*) FILTER (event_ts <= quoted_at AND incident = 'GOAL1') AS home_goals,
        count(*) FILTER (event_ts <= quoted_at AND incident = 'GOAL2') AS away_goals,
        count(*) FILTER (event_ts <= quoted_at AND incident = 'SHG1') AS home_shots_on_target,
        count(*) FILTER (event_ts <= quoted_at AND incident = 'SHG2') AS away_shots_on_target,
        count(*) FILTER (event_ts <= quoted_at AND incident = 'CR1') AS home_corners,
        count(*) FILTER (event_ts <= quoted_at AND incident = 'CR2') AS away_corners
    FROM valid_quotes JOIN usable_matches AS match USING (league, match_id) JOIN match_events USING (league, match_id)
    GROUP BY ALL
    HAVING quoted_at BETWEEN min(event_ts) AND max(event_ts)
), goal_minutes AS (
    SELECT match.season, result,
        coalesce(list(match_minute) FILTER (incident = 'GOAL1'), []) AS home,
        coalesce(list(match_minute) FILTER (incident = 'GOAL2'), []) AS away
    FROM usable_matches AS match JOIN match_events USING (league, match_id)
    GROUP BY league, match_id, match.season, result
), history AS (
    SELECT season, result, match_minute, count(*) AS n,
        len([m FOR m IN home IF m <= match_minute]) - len([m FOR m IN away IF m <= match_minute]) AS lead
    FROM goal_minutes, (SELECT DISTINCT match_minute FROM stated)
    GROUP BY ALL
), endings AS (
    SELECT quote_id, sum(n)::BIGINT AS precedents, sum(n * (result = outcome)::INT) / sum(n) AS p_model
    FROM stated JOIN history
        ON history.season < stated.season AND history.match_minute = stated.match_minute AND lead = home_goals - away_goals
    GROUP BY quote_id
)
SELECT stated.* EXCLUDE (season), coalesce(precedents, 0) AS precedents, p_model, p_model * book_odds - 1 AS edge
FROM stated LEFT JOIN endings USING (quote_id)
