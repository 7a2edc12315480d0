SELECT league, match_id, season, count(*) AS books,
    avg(home / overround) AS p_home, avg(draw / overround) AS p_draw, avg(away / overround) AS p_away
FROM full_books
GROUP BY ALL
