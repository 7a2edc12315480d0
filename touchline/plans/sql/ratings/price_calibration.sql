SELECT league, outcome, least(9, greatest(0, floor(round(10 * p, 9))))::INT AS bin, count(*) AS n,
    avg(p) AS mean_probability, avg((outcome = result)::INT) AS observed_rate
FROM (SELECT league, result, unnest(['H', 'D', 'A']) AS outcome, unnest([p_home, p_draw, p_away]) AS p FROM kickoff_prices)
GROUP BY ALL
