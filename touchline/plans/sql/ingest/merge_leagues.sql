SELECT * EXCLUDE (file_path, delivered_at, accepted) FROM parsed_lines WHERE accepted
