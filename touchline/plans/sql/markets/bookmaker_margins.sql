SELECT league, season, bookmaker, count(*) AS books, avg(overround) AS mean_overround,
    median(overround) AS median_overround, min(overround) AS min_overround, max(overround) AS max_overround
FROM full_books
GROUP BY ALL
