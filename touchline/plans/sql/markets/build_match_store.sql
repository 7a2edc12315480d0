WITH played AS (
    SELECT league, match_id, count(*) AS n_rows, min(kickoff_ts) AS kickoff_ts FROM match_table GROUP BY ALL
), described AS (
    SELECT league, match_id, coalesce(n_rows, 0) AS match_rows, kickoff_ts, count(quote_id) AS quotes,
        count(DISTINCT bookmaker) AS bookmakers, count(*) FILTER (quoted_at < kickoff_ts) AS prematch_quotes,
        min(quoted_at) AS first_quoted_at, max(quoted_at) AS last_quoted_at
    FROM played FULL JOIN valid_quotes USING (league, match_id)
    GROUP BY ALL
)
SELECT described.*,
    CASE WHEN quotes = 0 THEN 'unquoted' WHEN match_rows > 0 THEN 'quoted' WHEN scheduled THEN 'fixture' ELSE 'unknown'
    END AS coverage
FROM described LEFT JOIN (SELECT DISTINCT league, match_id, true AS scheduled FROM fixtures) USING (league, match_id)
