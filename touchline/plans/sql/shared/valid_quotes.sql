SELECT DISTINCT * FROM odds_quotes
WHERE league IS NOT NULL AND match_id IS NOT NULL AND bookmaker IS NOT NULL AND quoted_at IS NOT NULL
    AND outcome IN ('H', 'D', 'A') AND isfinite(book_odds) AND book_odds > 1
