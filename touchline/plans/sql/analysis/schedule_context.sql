SELECT now.league, now.match_id, now.side, now.team,
    (now.kickoff_ts::DATE - max(earlier.kickoff_ts)::DATE)::INT AS rest_days,
    count(*) FILTER (earlier.kickoff_ts >= now.kickoff_ts - INTERVAL 336 HOUR) AS matches_14d,
    count(*) FILTER (earlier.season = now.season) AS season_played,
    sum(if(earlier.season = now.season, earlier.points, 0))::BIGINT AS season_points
FROM usable_sides AS now
LEFT JOIN usable_sides AS earlier ON earlier.league = now.league AND earlier.team = now.team
    AND (earlier.kickoff_ts, earlier.match_id) < (now.kickoff_ts, now.match_id)
GROUP BY now.league, now.match_id, now.side, now.team, now.kickoff_ts
