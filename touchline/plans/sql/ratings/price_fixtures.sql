WITH closing AS (
    SELECT league, season AS last_season, teams, ratings FROM kickoff_replay
    QUALIFY match_no = max(match_no) OVER (PARTITION BY league)
),
known AS (
    SELECT *, year(scheduled_at - INTERVAL 7 MONTH) AS start_year, start_year || '-' || (start_year + 1) AS season,
        coalesce(list_avg(ratings), 1500) AS mean, if(season > last_season, 0.8e0, 1) AS kept,
        1500 - 0.85e0 * (mean - 1500) AS newcomer
    FROM fixtures LEFT JOIN closing USING (league)
    WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND scheduled_at IS NOT NULL
),
rated AS (
    SELECT league, match_id, home_team, away_team, scheduled_at, season,
        coalesce(mean + kept * (ratings[list_position(teams, home_team)] - mean), newcomer) AS home_elo,
        coalesce(mean + kept * (ratings[list_position(teams, away_team)] - mean), newcomer) AS away_elo
    FROM known
)
$add_prices
