-- Fragment: the caller's `played` matches as replay steps in season and id order.
SELECT *, row_number() OVER (PARTITION BY league ORDER BY season, match_id, home_team, away_team) AS match_no,
    league AS run, 30 AS k, 80 AS advantage, 0.2e0 AS regression
FROM played
