SELECT league, bookmaker, count(*) AS bets, count(*) FILTER (round(taken_odds / book_odds, 9) > 1) AS beat_close,
    avg(taken_odds / book_odds) AS mean_ratio, sum(stake * (taken_odds / book_odds)) / sum(stake) AS weighted_ratio
FROM upsert_bet_ledger JOIN closing_odds USING (league, match_id, bookmaker, outcome)
WHERE bet_id IN (SELECT bet_id FROM settle_bets WHERE settlement IN ('won', 'lost'))
GROUP BY league, bookmaker
