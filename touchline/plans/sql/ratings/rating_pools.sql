WITH RECURSIVE links AS (SELECT DISTINCT league, team, opponent FROM match_sides),
reached AS (
    SELECT DISTINCT league, team, team AS other FROM links
    UNION
    SELECT reached.league, reached.team, opponent FROM reached JOIN links ON links.league = reached.league AND links.team = other
),
members AS (SELECT league, team, min(other) AS pool_name FROM reached GROUP BY ALL),
sizes AS (
    SELECT league, pool_name, count(DISTINCT team) AS pool_teams, count(*) // 2 AS pool_matches
    FROM members JOIN match_sides USING (league, team)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (league, pool_name)
