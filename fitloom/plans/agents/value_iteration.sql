WITH RECURSIVE moves AS (
    SELECT DISTINCT * REPLACE (if(isfinite(reward), reward, 0) AS reward) FROM agent_moves
), sweeps (sweep, state_id, action_code, n_moves, q_value) AS (
    SELECT 0, state_id, action_code, count(*), 0::DOUBLE FROM moves GROUP BY state_id, action_code
    UNION ALL
    SELECT sweep + 1, state_id, action_code, n_moves, avg(reward + 0.99 * continues * coalesce(ahead, 0))
    FROM sweeps JOIN moves USING (state_id, action_code)
    LEFT JOIN (SELECT state_id AS next_state_id, max(q_value) AS ahead FROM sweeps GROUP BY ALL) USING (next_state_id)
    WHERE sweep < 20
    GROUP BY sweep, state_id, action_code, n_moves
)
SELECT state_id, action_code, n_moves, q_value, max(q_value) OVER (PARTITION BY state_id) AS state_value
FROM sweeps
WHERE sweep = 20
