WITH log AS (FROM merge_leagues),
events AS ($parse_times),
played AS ($count_matches),
steps AS ($steps_by_season),
rated AS (SELECT * EXCLUDE (teams, ratings) FROM ($replay_from_nothing))
$add_prices
