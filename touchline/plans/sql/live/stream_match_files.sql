SELECT * EXCLUDE (delivered_at, accepted) FROM parsed_lines WHERE accepted
