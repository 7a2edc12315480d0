SELECT league, match_id, outcome, count(*) AS bets, sum(stake)::DECIMAL(22, 2) AS staked,
    sum(stake::DECIMAL(22, 2) * taken_odds)::DECIMAL(32, 4) AS payout
FROM upsert_bet_ledger SEMI JOIN fixtures USING (league, match_id)
WHERE bet_status = 'accepted' AND outcome IN ('H', 'D', 'A') AND stake > 0 AND taken_odds > 1
GROUP BY ALL
