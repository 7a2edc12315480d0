-- Fragment: the replay of the caller's `steps` from empty state.
WITH opening AS (SELECT DISTINCT run, []::VARCHAR[] AS teams, []::DOUBLE[] AS ratings FROM steps)
SELECT * FROM ($replay_steps)
