SELECT bet_id, league, match_id, outcome, stake, taken_odds, season, result,
    CASE
        WHEN bet_status IS DISTINCT FROM 'accepted' THEN 'not_placed'
        WHEN (league IS NOT NULL AND match_id IS NOT NULL AND outcome IN ('H', 'D', 'A') AND stake > 0 AND taken_odds > 1)
            IS NOT TRUE THEN 'invalid'
        WHEN result IS NULL THEN 'open'
        WHEN result = outcome THEN 'won'
        ELSE 'lost'
    END AS settlement,
    (stake::DECIMAL(22, 2) * CASE settlement WHEN 'won' THEN taken_odds - 1 WHEN 'lost' THEN -1 END)::DECIMAL(22, 4) AS profit
FROM upsert_bet_ledger LEFT JOIN usable_matches USING (league, match_id)
