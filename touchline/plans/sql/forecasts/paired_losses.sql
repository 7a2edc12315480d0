-- What the significance tests start from: per scope and pair of models, the differences in loss on shared matches.
WITH losses AS (
    SELECT league, match_id, model_name,
        $squared_errors AS loss
    FROM prematch_forecasts
)
SELECT if(grouping(a.league) = 1, 'overall', 'league') AS scope, coalesce(a.league, 'all') AS league,
    a.model_name AS model_a, b.model_name AS model_b, count(*) AS matches, avg(a.loss) AS brier_a, avg(b.loss) AS brier_b,
    list(round((a.loss - b.loss) * 1e9)::BIGINT) AS differences
FROM losses AS a JOIN losses AS b ON a.league = b.league AND a.match_id = b.match_id AND a.model_name < b.model_name
GROUP BY a.model_name, b.model_name, ROLLUP (a.league)
