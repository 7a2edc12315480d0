WITH offers AS (
    SELECT *, 1.1e0 AS threshold FROM closing_odds JOIN ensemble_probabilities USING (league, match_id, season)
),
compared AS ($compare_offers)
SELECT bet_rule, league, season, count(*) AS bets, count(*) FILTER (won) AS won, avg(book_odds) AS mean_odds,
    round(sum(profit), 6) AS profit, round(sum(profit), 6) / count(*) AS roi
FROM ($place_bets)
GROUP BY bet_rule, league, season
