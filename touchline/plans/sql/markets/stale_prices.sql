WITH goals AS (
    SELECT league, match_id, event_ts AS goal_ts, min(match_minute) AS goal_minute,
        CASE WHEN min(incident) <> max(incident) THEN 'both' WHEN min(incident) = 'GOAL1' THEN 'home' ELSE 'away'
        END AS scorer
    FROM match_events SEMI JOIN usable_matches USING (league, match_id)
    WHERE incident IN ('GOAL1', 'GOAL2') AND event_ts IS NOT NULL
    GROUP BY league, match_id, event_ts
), followed AS (
    SELECT *, lead(quoted_at) OVER line AS next_at, lead(book_odds) OVER line AS next_odds
    FROM valid_quotes
    WINDOW line AS (PARTITION BY league, match_id, bookmaker, outcome ORDER BY quoted_at, quote_id)
), overtaken AS (
    SELECT *, (epoch_us(next_at) - epoch_us(goal_ts)) / 1e6 AS waited
    FROM followed JOIN goals USING (league, match_id)
    WHERE quoted_at < goal_ts AND (next_at IS NULL OR goal_ts <= next_at)
    QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY goal_ts) = 1
)
SELECT quote_id, league, match_id, bookmaker, outcome, quoted_at, book_odds, goal_ts, goal_minute, scorer,
    CASE WHEN waited <= 600 THEN next_odds END AS new_odds,
    CASE WHEN waited <= 600 THEN waited END AS stale_seconds,
    1 / new_odds - 1 / book_odds AS probability_move
FROM overtaken
