WITH taken AS (
    SELECT *, CASE WHEN book_odds >= 1 / p_model THEN 'value' ELSE 'as_written' END AS bet_rule
    FROM compare_in_play_odds
    WHERE precedents >= 30 AND p_model > 0
        AND round(greatest(book_odds / (1 / p_model), 1 / p_model / book_odds), 9) >= 1.1
    QUALIFY row_number() OVER (
        PARTITION BY bet_rule, league, match_id, outcome ORDER BY quoted_at, book_odds DESC, quote_id
    ) = 1
), settled AS (
    SELECT bet_rule, league, (least((match_minute - 1) // 15, 5) * 15 + 1)::INT AS first_minute, edge,
        outcome = result AS won, if(won, book_odds - 1, -1) AS gain
    FROM taken JOIN usable_matches USING (league, match_id)
)
SELECT bet_rule, league, first_minute, count(*) AS bets, count(*) FILTER (won) AS wins, sum(gain) AS profit,
    avg(edge) AS expected_roi, avg(gain) AS roi
FROM settled
GROUP BY ALL
