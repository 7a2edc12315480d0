WITH events AS (FROM timed_incidents)
$count_matches
