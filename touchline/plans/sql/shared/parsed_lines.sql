WITH aligned AS (
    SELECT file_path, line.delivered_at, line.well_quoted AND len(line.fields) <= len(header.fields) AS fits,
        line.fields[list_position(header.fields, 'RBallID')] AS id_text,
        line.fields[list_position(header.fields, 'HomeTeam')] AS home_team,
        line.fields[list_position(header.fields, 'AwayTeam')] AS away_team,
        line.fields[list_position(header.fields, 'Timestamp')] AS event_time,
        line.fields[list_position(header.fields, 'Incident')] AS incident,
        line.fields[list_position(header.fields, 'IncidentNumber')] AS number_text,
        line.fields[list_position(header.fields, 'Minute')] AS minute_text
    FROM file_lines AS line JOIN file_lines AS header USING (file_path)
    WHERE header.line_no = 1 AND line.line_no > 1
)
SELECT split_part(file_path, '/', 1) AS league, TRY_CAST(id_text AS BIGINT) AS match_id,
    home_team, away_team, event_time, incident,
    TRY_CAST(number_text AS INT) AS incident_number, TRY_CAST(minute_text AS INT) AS match_minute,
    file_path, delivered_at,
    fits
        AND (id_text IS NULL OR (regexp_full_match(id_text, '[+-]?\d+') AND match_id IS NOT NULL))
        AND (number_text IS NULL OR (regexp_full_match(number_text, '[+-]?\d+') AND incident_number IS NOT NULL))
        AND (minute_text IS NULL OR (regexp_full_match(minute_text, '[+-]?\d+') AND match_minute IS NOT NULL))
        AS accepted
FROM aligned
