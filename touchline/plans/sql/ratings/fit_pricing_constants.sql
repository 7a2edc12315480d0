WITH RECURSIVE search AS (
    SELECT DISTINCT league, 0 AS step, 0e0 AS x FROM kickoff_prices
    UNION ALL
    SELECT league, step + 1,
        x + 200 / 2 ** step * sign(sum(
            CASE result WHEN 'H' THEN 1 WHEN 'D' THEN 0.5 ELSE 0 END - 1 / (1 + pow(10, (away_elo - home_elo - x) / 400))
        ))
    FROM search JOIN kickoff_prices USING (league)
    WHERE step < 50
    GROUP BY league, step, x
)
SELECT league, count(*) AS matches, x AS home_advantage,
    count(*) FILTER (result = 'D') / sum(exp(-abs(home_elo - away_elo) / 400)) AS draw_constant
FROM kickoff_prices JOIN search USING (league)
WHERE step = 50
GROUP BY league, x
