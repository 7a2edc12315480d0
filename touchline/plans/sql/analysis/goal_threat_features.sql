-- States are eliminated one by one: what led into a state is passed on to where that state leads.
-- State 0 leads to each state as often as it was visited, so its share of goals in the end is the threat.
WITH RECURSIVE plays AS (
    SELECT *, if(incident LIKE '%1', 'home', 'away') AS side,
        list_position(
            ['CR', 'SHG', 'F', 'O', 'PEN', 'BLOCKED', 'GK', 'SHB', 'TI', 'SHW', 'BUILDUP', 'PRESS', 'BOX', 'GOAL'],
            incident[:-2]
        ) AS state
    FROM match_events
    WHERE state IS NOT NULL AND incident[-1] IN ('1', '2')
), steps AS (
    SELECT league, match_id, side, state AS origin, if(lead(side) OVER play = side, lead(state) OVER play, 15) AS target
    FROM plays
    WINDOW play AS (PARTITION BY league, match_id ORDER BY event_ts, incident_number NULLS LAST, incident)
    QUALIFY state < 14
), sides AS (
    SELECT league, match_id, side, team, row_number() OVER (ORDER BY league, team, kickoff_ts, match_id) AS side_no
    FROM usable_sides
), pooled AS (
    SELECT now.side_no, steps.side = past.side AS own, unnest([origin, 0]) AS a, unnest([target, origin]) AS b
    FROM sides AS now
    JOIN sides AS past ON past.league = now.league AND past.team = now.team AND now.side_no - past.side_no BETWEEN 1 AND 5
    JOIN steps ON steps.league = past.league AND steps.match_id = past.match_id
), chains AS (
    SELECT 1 AS next_state, side_no, own, a, b, count(*)::DOUBLE AS weight FROM pooled GROUP BY ALL
    UNION ALL
    SELECT link.next_state + 1, link.side_no, link.own, link.a, coalesce(onward.b, link.b),
        sum(link.weight * coalesce(onward.part, 1))
    FROM chains AS link LEFT JOIN (
        SELECT *, weight / sum(weight) OVER (PARTITION BY side_no, own) AS part FROM chains WHERE a = next_state AND b <> a
    ) AS onward ON onward.side_no = link.side_no AND onward.own = link.own AND onward.a = link.b
    WHERE link.a <> link.next_state AND link.next_state < 14
    GROUP BY ALL
), threats AS (
    SELECT side_no, round(sum(weight) FILTER (own))::BIGINT AS n,
        sum(weight * (b = 14)::INT) FILTER (own) / sum(weight) FILTER (own) AS goal_threat,
        sum(weight * (b = 14)::INT) FILTER (NOT own) / sum(weight) FILTER (NOT own) AS threat_allowed
    FROM chains WHERE next_state = 14 GROUP BY side_no
)
SELECT league, match_id, side, team, coalesce(n, 0) AS transitions, goal_threat, threat_allowed
FROM sides LEFT JOIN threats USING (side_no)
