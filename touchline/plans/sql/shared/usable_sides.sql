SELECT * FROM match_sides SEMI JOIN usable_matches USING (league, match_id)
