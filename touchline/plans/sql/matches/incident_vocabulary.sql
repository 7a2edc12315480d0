SELECT incident, count(*) AS n_rows, count(*) FILTER (match_minute > 0) AS in_play_rows,
    count(DISTINCT (league, match_id)) FILTER (match_id IS NOT NULL) AS matches, counter_name,
    counter_name IS NULL AND regexp_full_match(incident, '[ -~]*')
        AND upper(trim(incident, ' ')) IN (SELECT incident FROM counter_codes) AS near_miss
FROM incidents LEFT JOIN counter_codes USING (incident)
WHERE incident IS NOT NULL
GROUP BY incident, counter_name
