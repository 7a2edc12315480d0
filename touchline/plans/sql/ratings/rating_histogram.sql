WITH points AS (
    SELECT league, season, unnest(['home', 'away']) AS side, round(unnest([home_elo, away_elo]) * 1e6)::BIGINT AS micro
    FROM season_replay
),
bins AS (
    SELECT *, unnest(range(30))::INT AS bin
    FROM (
        SELECT league, season, side, min(micro) - if(min(micro) = max(micro), 500000, 0) AS lo,
            max(micro) + if(min(micro) = max(micro), 500000, 0) AS hi
        FROM points
        GROUP BY ALL
    )
)
SELECT league, season, side, bin, (lo + bin * (hi - lo) / 30) / 1e6 AS bin_lo,
    (lo + (bin + 1) * (hi - lo) / 30) / 1e6 AS bin_hi,
    count(*) FILTER (30 * (micro - lo) >= bin * (hi - lo) AND (30 * (micro - lo) < (bin + 1) * (hi - lo) OR bin = 29)) AS n
FROM bins JOIN points USING (league, season, side)
GROUP BY ALL
