SELECT * FROM stream_match_files
UNION ALL BY NAME
SELECT * FROM incidents
