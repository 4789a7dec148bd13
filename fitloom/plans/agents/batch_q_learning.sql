WITH RECURSIVE moves AS (
    SELECT DISTINCT * REPLACE (if(isfinite(reward), reward, 0) AS reward) FROM agent_moves
), sweeps (sweep, state_id, action_code, q_value, td_value) AS (
    SELECT DISTINCT 0, state_id, action_code, 0::DOUBLE, 0::DOUBLE FROM moves
    UNION ALL
    SELECT DISTINCT ON (state_id, action_code) sweep + 1, state_id, action_code,
        0.99 * q_value
            + 0.01 * avg(reward + 0.99 * continues * coalesce(best, 0)) OVER (PARTITION BY state_id, action_code),
        0.99 * td_value + 0.01 * avg(reward + 0.99 * continues * coalesce(ahead, 0)) OVER (PARTITION BY state_id)
    FROM sweeps JOIN moves USING (state_id, action_code)
    LEFT JOIN (
        SELECT state_id AS next_state_id, max(q_value) AS best, max(td_value) AS ahead FROM sweeps GROUP BY ALL
    ) USING (next_state_id)
    WHERE sweep < 20
)
SELECT state_id, action_code, q_value, td_value FROM sweeps WHERE sweep = 20
