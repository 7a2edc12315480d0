SELECT league, league || '_combined.csv' AS table_name, count(*) AS n_rows FROM merge_leagues GROUP BY league
