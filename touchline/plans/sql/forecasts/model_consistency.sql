SELECT model_name, count(*) AS cells, count(*) FILTER (accuracy > 0.6e0) AS cells_on_target, avg(accuracy) AS mean_accuracy,
    stddev_samp(accuracy) AS std_accuracy, min(accuracy) AS min_accuracy, max(accuracy) AS max_accuracy,
    first(league ORDER BY accuracy, league, season) AS worst_league,
    first(season ORDER BY accuracy, league, season) AS worst_season
FROM (
    SELECT model_name, league, season, count(*) FILTER (predicted = result) / count(*) AS accuracy
    FROM prematch_forecasts
    GROUP BY ALL
    HAVING count(*) >= 10
)
GROUP BY model_name
