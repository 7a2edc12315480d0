WITH kickoffs AS (
    SELECT league, season, kickoff_ts, count(*) AS n, sum(stake) AS staked, sum(stake * profit) AS gain
    FROM (
        SELECT *, least(0.25e0 * edge / (book_odds - 1), 0.05e0) AS stake
        FROM backtest_bets JOIN safe_bets USING (bet_rule, league, match_id, outcome, season, bookmaker, book_odds)
    )
    WHERE bet_rule = 'value'
    GROUP BY ALL
),
openings AS (
    SELECT league, season, kickoff_ts AS opened
    FROM kickoffs
    QUALIFY coalesce(
        lag(kickoff_ts) OVER (PARTITION BY league, season ORDER BY kickoff_ts) <= kickoff_ts - INTERVAL 3 HOUR, true)
),
sessions AS (
    SELECT k.league, k.season, opened, sum(n) AS n, least(sum(k.staked), 0.95e0) AS staked,
        1 + sum(gain) * least(0.95e0 / sum(k.staked), 1) AS factor
    FROM kickoffs k ASOF JOIN openings o ON k.league = o.league AND k.season = o.season AND kickoff_ts >= opened
    GROUP BY ALL
),
bankrolls AS (
    SELECT *, product(factor) OVER (PARTITION BY league, season ORDER BY opened) AS bankroll FROM sessions
),
peaks AS (
    SELECT *, greatest(1, max(bankroll) OVER (PARTITION BY league, season ORDER BY opened)) AS peak FROM bankrolls
)
SELECT league, season, sum(n)::BIGINT AS bets, sum(staked) / sum(n) AS mean_stake, ln(product(factor)) AS log_growth,
    max(1 - bankroll / peak) AS max_drawdown
FROM peaks
GROUP BY league, season
