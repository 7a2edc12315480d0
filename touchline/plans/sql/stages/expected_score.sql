SELECT *, 1 / (1 + pow(10, (away_elo - home_elo - 80) / 400)) AS expected_score FROM elo_ratings
