SELECT league, team, rating FROM imported_ratings WHERE isfinite(rating)
