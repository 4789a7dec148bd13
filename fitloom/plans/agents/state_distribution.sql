WITH RECURSIVE moves AS (
    SELECT DISTINCT * REPLACE (if(isfinite(reward), reward, 0) AS reward) FROM agent_moves
), chain AS (
    SELECT state_id, next_state_id, count(*) / sum(count(*)) OVER (PARTITION BY state_id) AS chance
    FROM moves
    GROUP BY state_id, next_state_id
), starts AS (
    SELECT state_id, count(*) / sum(count(*)) OVER () AS mass
    FROM (SELECT arg_min(state_id, step_no) AS state_id FROM moves GROUP BY episode_id)
    GROUP BY state_id
), walk (step, state_id, mass) AS (
    SELECT 0, state_id, mass FROM starts
    UNION ALL
    SELECT step + 1, coalesce(next_state_id, state_id), sum(mass * coalesce(chance, 1))
    FROM walk LEFT JOIN chain USING (state_id)
    WHERE step < 50
    GROUP BY ALL
)
SELECT state_id, coalesce(max(mass) FILTER (step = 0), 0) AS start_probability,
    coalesce(max(mass) FILTER (step = 50), 0) AS probability
FROM (SELECT state_id FROM moves UNION SELECT next_state_id FROM moves) LEFT JOIN walk USING (state_id)
GROUP BY state_id
