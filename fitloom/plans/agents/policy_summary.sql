WITH moves AS (
    SELECT DISTINCT * REPLACE (if(isfinite(reward), reward, 0) AS reward) FROM agent_moves
), episodes AS (
    SELECT first(policy_name ORDER BY step_no) AS policy_name, count(*) AS n_moves, sum(reward) AS total,
        min(continues) = 0 AS is_finished
    FROM moves
    GROUP BY episode_id
)
SELECT policy_name, count(*) AS n_episodes, count(*) FILTER (is_finished) AS n_finished, avg(n_moves) AS mean_length,
    avg(total) AS mean_total, stddev_pop(total) AS std_total, min(total) AS min_total, max(total) AS max_total
FROM episodes
WHERE policy_name IS NOT NULL
GROUP BY policy_name
