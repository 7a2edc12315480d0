WITH acceptances AS (
    SELECT bet_id, league, match_id, bookmaker, outcome, updated_at AS accepted_at, stake, taken_odds
    FROM bet_updates
    WHERE bet_status = 'accepted' AND stake > 0 AND taken_odds > 1
    QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY updated_at, update_id) = 1
)
SELECT b.*, q.quote_id, q.book_odds,
    (epoch_us(b.accepted_at) - epoch_us(q.quoted_at)) / 1e6 AS quote_age_seconds,
    b.taken_odds::DOUBLE / q.book_odds - 1 AS slippage
FROM acceptances b LEFT JOIN valid_quotes q
    ON q.league = b.league AND q.match_id = b.match_id AND q.bookmaker = b.bookmaker AND q.outcome = b.outcome
    AND q.quoted_at <= b.accepted_at
QUALIFY row_number() OVER (PARTITION BY b.bet_id ORDER BY q.quoted_at DESC, q.quote_id DESC) = 1
