SELECT bet_id, update_id, league, match_id, bookmaker, outcome, stake, taken_odds, bet_status, updated_at,
    min(updated_at) OVER (PARTITION BY bet_id) AS placed_at, count(DISTINCT update_id) OVER (PARTITION BY bet_id) AS updates
FROM bet_updates
QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY updated_at DESC, update_id DESC) = 1
