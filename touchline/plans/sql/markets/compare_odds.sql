SELECT league, match_id, bookmaker, outcome, season, p_model, model_odds, book_odds, p_implied, edge
FROM compared_closing_odds
