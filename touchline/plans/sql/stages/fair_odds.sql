WITH rated AS (FROM elo_ratings)
$add_prices
