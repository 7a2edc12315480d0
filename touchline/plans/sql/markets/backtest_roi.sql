WITH balances AS (
    SELECT *, sum(profit) OVER (PARTITION BY bet_rule, league, season ORDER BY bet_no) AS balance FROM backtest_bets
),
falls AS (
    SELECT *, greatest(0, max(balance) OVER (PARTITION BY bet_rule, league, season ORDER BY bet_no)) - balance AS fall
    FROM balances
)
SELECT bet_rule, league, season, count(*) AS bets, count(*) FILTER (won) AS won, round(sum(profit), 6) AS profit,
    round(sum(profit), 6) / count(*) AS roi, round(max(fall), 6) AS max_drawdown
FROM falls
GROUP BY bet_rule, league, season
