WITH offers AS (
    FROM fixture_offers
    QUALIFY row_number() OVER (PARTITION BY match_id, bookmaker, outcome ORDER BY quoted_at DESC, quote_id DESC) = 1
)
SELECT league, match_id, bookmaker, outcome, scheduled_at, quote_id, book_odds, p_model, model_odds, edge, bet_rule
FROM ($compare_offers)
WHERE bet_rule IS NOT NULL
