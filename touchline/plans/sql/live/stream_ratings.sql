SELECT league, team, rating, appearances FROM final_ratings
