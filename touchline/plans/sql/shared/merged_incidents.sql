WITH winners AS (
    SELECT * EXCLUDE (delivered_at, accepted)
    FROM parsed_lines
    WHERE accepted AND match_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY league, match_id ORDER BY delivered_at DESC, file_path DESC) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM incidents ANTI JOIN winners USING (league, match_id)
