WITH settled AS (
    SELECT league, bookmaker, book_odds, outcome = result AS won,
        list_max([shortest FOR shortest IN [1, 1.5, 2, 3, 5, 10]::DOUBLE[] IF shortest <= book_odds]) AS min_odds
    FROM closing_odds JOIN usable_matches USING (league, match_id)
)
SELECT league, bookmaker, min_odds, count(*) AS prices, count(*) FILTER (won) AS wins,
    avg(1 / book_odds) AS implied_rate, avg(won::INT) AS win_rate,
    avg(CASE WHEN won THEN book_odds - 1 ELSE -1 END) AS roi
FROM settled
GROUP BY league, bookmaker, min_odds
