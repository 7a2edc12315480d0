SELECT bet_rule, league, match_id, outcome, bookmaker, quote_id, book_odds, edge, 1::DECIMAL(12, 2) AS stake
FROM find_safe_bets
ANTI JOIN (FROM upsert_bet_ledger WHERE bet_status IN ('requested', 'accepted')) USING (league, match_id, outcome)
QUALIFY row_number() OVER (PARTITION BY bet_rule, match_id, outcome ORDER BY book_odds DESC, bookmaker) = 1
