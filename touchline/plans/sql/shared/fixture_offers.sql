SELECT *, 1.1e0 AS threshold
FROM valid_quotes JOIN price_fixtures USING (league, match_id)
WHERE quoted_at < scheduled_at
