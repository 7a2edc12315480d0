WITH offers AS (FROM fixture_offers)
SELECT quote_id, league, match_id, bookmaker, outcome, quoted_at, book_odds, p_model, model_odds, bet_rule
FROM ($compare_offers)
WHERE bet_rule IS NOT NULL
