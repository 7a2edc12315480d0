WITH best AS (
    FROM closing_odds
    QUALIFY row_number() OVER (PARTITION BY league, match_id, outcome ORDER BY book_odds DESC, bookmaker) = 1
)
SELECT league, match_id, home.book_odds AS odds_home, home.bookmaker AS bookmaker_home,
    draw.book_odds AS odds_draw, draw.bookmaker AS bookmaker_draw, away.book_odds AS odds_away,
    away.bookmaker AS bookmaker_away, 1 / odds_home + 1 / odds_draw + 1 / odds_away AS inverse_sum, 1 / inverse_sum AS payout
FROM best AS home JOIN best AS draw USING (league, match_id) JOIN best AS away USING (league, match_id)
WHERE home.outcome = 'H' AND draw.outcome = 'D' AND away.outcome = 'A' AND round(inverse_sum, 9) < 1
