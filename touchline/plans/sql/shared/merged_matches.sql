WITH log AS (FROM merged_incidents),
events AS ($parse_times)
$count_matches
