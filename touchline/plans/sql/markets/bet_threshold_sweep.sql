WITH offers AS (
    SELECT *, threshold_pct / 100 AS threshold
    FROM (
        SELECT *, unnest(range(105, 151, 5))::INT AS threshold_pct
        FROM closing_odds JOIN kickoff_prices USING (league, match_id, season)
    )
),
compared AS ($compare_offers),
cases AS (SELECT *, unnest(['value', 'as_written']) AS bet_rule FROM (SELECT DISTINCT league, threshold_pct FROM compared))
SELECT league, bet_rule, threshold_pct, count(profit) AS bets, count(*) FILTER (won) AS won,
    coalesce(round(sum(profit), 6), 0) AS profit, round(sum(profit), 6) / count(profit) AS roi
FROM cases LEFT JOIN ($place_bets) USING (league, bet_rule, threshold_pct)
GROUP BY league, bet_rule, threshold_pct
