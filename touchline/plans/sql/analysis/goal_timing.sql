WITH bands AS (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS band FROM (SELECT DISTINCT league, season FROM match_table)),
counted AS (
    SELECT league, season, band, count(*) FILTER (incident = 'GOAL1') AS home_goals,
        count(*) FILTER (incident = 'GOAL2') AS away_goals
    FROM bands
    LEFT JOIN (SELECT *, least(6, (match_minute - 1) // 15 + 1) AS band FROM match_events) USING (league, season, band)
    GROUP BY ALL
)
SELECT *, (home_goals + away_goals) / nullif(sum(home_goals + away_goals) OVER (PARTITION BY league, season), 0) AS goal_share
FROM counted
