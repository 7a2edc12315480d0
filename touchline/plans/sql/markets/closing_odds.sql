WITH moves AS (
    SELECT valid_quotes.*, season, row_number() OVER line AS quote_no, book_odds <> lag(book_odds) OVER line AS moved
    FROM valid_quotes JOIN usable_matches USING (league, match_id)
    WHERE quoted_at < kickoff_ts
    WINDOW line AS (PARTITION BY league, match_id, bookmaker, outcome ORDER BY quoted_at, quote_id)
)
SELECT league, match_id, bookmaker, outcome, season, count(*) AS quotes, arg_min(book_odds, quote_no) AS opening_odds,
    arg_max(quote_id, quote_no) AS quote_id, max(quoted_at) AS quoted_at, arg_max(book_odds, quote_no) AS book_odds,
    count(*) FILTER (moved) AS price_changes
FROM moves
GROUP BY league, match_id, bookmaker, outcome, season
