-- Fragment: the caller's `log` with parsed time and season.
SELECT *, (start_year::VARCHAR || '-' || (start_year + 1)::VARCHAR) AS season
FROM (
    SELECT *, year(event_ts) - (month(event_ts) < 8)::INT AS start_year
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(event_time, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d') AND event_time NOT LIKE '%/0000 %'
                THEN try_strptime(event_time, '%m/%d/%Y %H:%M:%S')
            END AS event_ts
        FROM log
    )
)
