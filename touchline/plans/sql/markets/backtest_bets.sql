WITH compared AS (FROM compared_closing_odds)
SELECT bet_rule, league, match_id, outcome, season, kickoff_ts, bookmaker, book_odds, won, profit,
    row_number() OVER in_order AS bet_no, round(sum(profit) OVER in_order, 6) AS running_profit
FROM ($place_bets)
WINDOW in_order AS (PARTITION BY bet_rule, league ORDER BY kickoff_ts, match_id, strpos('HDA', outcome))
