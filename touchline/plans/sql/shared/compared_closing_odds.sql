WITH offers AS (SELECT *, 1.1e0 AS threshold FROM closing_odds JOIN kickoff_prices USING (league, match_id, season))
$compare_offers
