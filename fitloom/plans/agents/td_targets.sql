WITH moves AS (
    SELECT DISTINCT * REPLACE (if(isfinite(reward), reward, 0) AS reward) FROM agent_moves
), q AS (
    SELECT state_id, action_code, avg(reward) AS q_value FROM moves GROUP BY ALL
), best AS (
    SELECT state_id AS next_state_id, max(q_value) AS ahead FROM q GROUP BY ALL
)
SELECT episode_id, step_no, q_value, reward + 0.99 * continues * coalesce(ahead, 0) AS target,
    if(abs(target - q_value) <= 1, (target - q_value) ^ 2, 2 * abs(target - q_value) - 1) AS loss
FROM moves JOIN q USING (state_id, action_code) LEFT JOIN best USING (next_state_id)
