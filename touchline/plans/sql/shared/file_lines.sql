-- The non-empty lines of the match files, split into unquoted fields. Line 1 is the header.
WITH numbered AS (
    SELECT file_path, delivered_at, line, row_number() OVER (PARTITION BY file_path ORDER BY place) AS line_no
    FROM (
        SELECT file_path, delivered_at, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (
            SELECT *, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS parts
            FROM match_files
            WHERE regexp_full_match(file_path, '[^/]+/[^/]+\.csv')
        )
    )
    WHERE line <> ''
)
SELECT file_path, delivered_at, line_no,
    regexp_full_match(',' || line, '(,("([^"]|"")*"|[^,"][^,]*|))+') AS well_quoted,
    [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
FROM numbered
