WITH log AS (FROM incidents)
$parse_times
