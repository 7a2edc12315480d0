SELECT *, profit / staked AS roi, sum(profit) OVER so_far AS running_profit,
    sum(profit) OVER so_far / sum(staked) OVER so_far AS running_roi
FROM (
    SELECT league, season, count(*) AS bets, count(*) FILTER (settlement = 'won') AS won,
        sum(stake)::DECIMAL(22, 2) AS staked, sum(profit)::DECIMAL(32, 4) AS profit
    FROM settle_bets
    WHERE settlement IN ('won', 'lost')
    GROUP BY league, season
)
WINDOW so_far AS (PARTITION BY league ORDER BY season)
