SELECT league, match_id, outcome, count(*) OVER (PARTITION BY league, match_id, outcome) AS bookmakers,
    bookmaker, book_odds, quoted_at
FROM (
    FROM valid_quotes
    QUALIFY row_number() OVER (PARTITION BY league, match_id, outcome, bookmaker ORDER BY quoted_at DESC, quote_id DESC) = 1
)
QUALIFY row_number() OVER (PARTITION BY league, match_id, outcome ORDER BY book_odds DESC, bookmaker) = 1
