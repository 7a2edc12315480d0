WITH scoped AS (
    SELECT unnest(['season', 'league', 'model']) AS scope, model_name, unnest([league, league, 'all']) AS league,
        unnest([season, 'all', 'all']) AS season, predicted, result
    FROM prematch_forecasts
)
SELECT scope, model_name, league, season, outcome, count(*) AS matches, avg((predicted = result)::INT) AS accuracy,
    count(*) FILTER (predicted = outcome) AS n_predicted, count(*) FILTER (result = outcome) AS n_actual,
    count(*) FILTER (predicted = outcome AND result = outcome) AS hits,
    hits / nullif(n_predicted, 0) AS class_precision, hits / nullif(n_actual, 0) AS class_recall
FROM (SELECT *, unnest(['H', 'D', 'A']) AS outcome FROM scoped)
GROUP BY scope, model_name, league, season, outcome
