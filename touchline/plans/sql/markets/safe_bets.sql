SELECT league, match_id, bookmaker, outcome, bet_rule, season, p_model, model_odds, book_odds, edge
FROM compared_closing_odds
WHERE bet_rule IS NOT NULL
