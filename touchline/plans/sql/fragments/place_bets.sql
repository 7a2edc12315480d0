-- Fragment: the best passing price per threshold, rule and selection of the caller's `compared` offers.
SELECT *, outcome = result AS won, if(outcome = result, book_odds - 1, -1) AS profit
FROM compared
WHERE bet_rule IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY threshold, bet_rule, league, match_id, outcome ORDER BY book_odds DESC, bookmaker
) = 1
