SELECT now.league, now.match_id, count(earlier.points) AS meetings, count(*) FILTER (earlier.points = 3) AS wins,
    count(*) FILTER (earlier.points = 1) AS draws, count(*) FILTER (earlier.points = 0) AS losses,
    coalesce(sum(earlier.goals - earlier.conceded), 0)::BIGINT AS goal_diff, max(earlier.kickoff_ts) AS last_meeting_ts
FROM usable_matches AS now
LEFT JOIN usable_sides AS earlier ON earlier.league = now.league AND earlier.team = now.home_team
    AND earlier.opponent = now.away_team AND (earlier.kickoff_ts, earlier.match_id) < (now.kickoff_ts, now.match_id)
GROUP BY now.league, now.match_id
