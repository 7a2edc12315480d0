SELECT * EXCLUDE (expected_score, shift), home_elo + shift AS home_elo_after, away_elo - shift AS away_elo_after
FROM (
    SELECT *, 30 * (CASE result WHEN 'H' THEN 1 WHEN 'D' THEN 0.5 ELSE 0 END - scored.expected_score) AS shift
    FROM expected_score AS scored
)
