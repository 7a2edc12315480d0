WITH headers AS (
    SELECT file_path,
        [
            list_position(['RBallID', 'HomeTeam', 'AwayTeam', 'Timestamp', 'Incident', 'IncidentNumber', 'Minute'], name)
            FOR name IN fields
        ] AS places,
        list_filter(places, lambda place, n: place IS NOT NULL AND list_position(places, place) = n) AS known
    FROM file_lines
    WHERE line_no = 1
),
counts AS (
    SELECT file_path, count(*) FILTER (accepted) AS good, count(*) FILTER (NOT accepted) AS bad
    FROM parsed_lines
    GROUP BY file_path
),
checked AS (
    SELECT file_path, CASE WHEN good IS NULL THEN 'empty' WHEN bad > 0 THEN 'damaged' ELSE 'ok' END AS verdict,
        coalesce(good, 0) AS accepted_rows, coalesce(bad, 0) AS rejected_rows,
        (7 - coalesce(len(known), 0))::INT AS missing_columns,
        coalesce(len(places) - list_count(places), 0)::INT AS unknown_columns,
        coalesce(known <> list_sort(known), false) AS reordered,
        nullif(min(file_path) OVER (PARTITION BY split_part(file_path, '/', 1), file_text), file_path) AS copy_of
    FROM match_files LEFT JOIN headers USING (file_path) LEFT JOIN counts USING (file_path)
    WHERE regexp_full_match(file_path, '[^/]+/[^/]+\.csv')
)
SELECT file_path, coalesce(verdict, 'ignored') AS verdict, checked.* EXCLUDE (file_path, verdict)
FROM match_files LEFT JOIN checked USING (file_path)
