WITH steps AS (
    SELECT league, match_id, home_team, away_team, season, kickoff_ts, result,
        row_number() OVER (PARTITION BY league ORDER BY kickoff_ts, match_id) AS match_no,
        league AS run, 30 AS k, 80 AS advantage, 0.2e0 AS regression
    FROM usable_matches
)
SELECT * FROM ($replay_from_nothing)
