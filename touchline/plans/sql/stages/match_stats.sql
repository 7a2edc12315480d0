SELECT * EXCLUDE (result) FROM match_table
