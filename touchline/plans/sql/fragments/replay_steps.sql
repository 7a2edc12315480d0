-- Fragment: each run's teams and ratings after every match of the caller's `steps`, from `opening`.
WITH RECURSIVE state AS (
    SELECT run, 0::BIGINT AS match_no, NULL::VARCHAR AS season, teams, ratings, NULL::DOUBLE AS home_elo,
        NULL::DOUBLE AS away_elo
    FROM opening
    UNION ALL (
        WITH joined AS (
            SELECT steps.*, teams, ratings, list_avg(ratings) AS mean, steps.season IS DISTINCT FROM state.season AS rolls
            FROM state JOIN steps ON steps.run = state.run AND steps.match_no = state.match_no + 1
        ),
        rolled AS (
            SELECT * REPLACE (if(rolls, [mean + (1 - regression) * (r - mean) FOR r IN ratings], ratings) AS ratings)
            FROM joined
        ),
        with_home AS (
            SELECT * REPLACE (
                if(home_team IN teams, teams, teams || [home_team]) AS teams,
                if(home_team IN teams, ratings, ratings || [1500 - 0.85e0 * coalesce(list_avg(ratings) - 1500, 0)]) AS ratings
            )
            FROM rolled
        ),
        with_away AS (
            SELECT * REPLACE (
                if(away_team IN teams, teams, teams || [away_team]) AS teams,
                if(away_team IN teams, ratings, ratings || [1500 - 0.85e0 * (list_avg(ratings) - 1500)]) AS ratings
            )
            FROM with_home
        ),
        scored AS (
            SELECT *, ratings[list_position(teams, home_team)] AS h, ratings[list_position(teams, away_team)] AS a,
                k * (CASE result WHEN 'H' THEN 1 WHEN 'D' THEN 0.5 ELSE 0 END - 1 / (1 + pow(10, (a - h - advantage) / 400)))
                    AS shift
            FROM with_away
        )
        SELECT run, match_no, season, teams,
            list_transform(
                ratings, lambda r, n: CASE teams[n] WHEN away_team THEN a - shift WHEN home_team THEN h + shift ELSE r END
            ),
            h, a
        FROM scored
    )
)
SELECT steps.* EXCLUDE (run, k, advantage, regression), home_elo, away_elo, teams, ratings
FROM steps JOIN state USING (run, match_no)
