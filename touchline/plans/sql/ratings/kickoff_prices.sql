WITH rated AS (SELECT * EXCLUDE (teams, ratings) FROM kickoff_replay)
$add_prices
