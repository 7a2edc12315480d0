SELECT * EXCLUDE (odds_home, odds_draw, odds_away) FROM fair_odds
