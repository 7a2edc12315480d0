SELECT league, match_id, season, bookmaker, sum(1 / book_odds) AS overround,
    sum(1 / book_odds) FILTER (outcome = 'H') AS home, sum(1 / book_odds) FILTER (outcome = 'D') AS draw,
    sum(1 / book_odds) FILTER (outcome = 'A') AS away
FROM closing_odds
GROUP BY ALL
HAVING count(*) = 3
