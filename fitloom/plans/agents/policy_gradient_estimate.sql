WITH moves AS (
    SELECT DISTINCT * REPLACE (if(isfinite(reward), reward, 0) AS reward) FROM agent_moves
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY step_no) AS place FROM moves
), credited AS (
    SELECT own.episode_id, own.step_no, sum(later.reward * 0.95::DOUBLE ^ (later.place - own.place)) AS discounted_return
    FROM numbered AS own JOIN numbered AS later ON later.episode_id = own.episode_id AND later.place >= own.place
    GROUP BY ALL
), weighted AS (
    SELECT policy_name, gradient,
        (discounted_return - avg(discounted_return) OVER own) / nullif(stddev_pop(discounted_return) OVER own, 0) AS weight
    FROM moves JOIN credited USING (episode_id, step_no)
    WHERE policy_name IS NOT NULL
    WINDOW own AS (PARTITION BY policy_name)
)
SELECT policy_name, axis::INT AS component, count(*) AS n_moves,
    avg(coalesce(weight, 0) * gradient[axis + 1]) AS mean_gradient
FROM weighted, range(4) AS axes (axis)
WHERE len(gradient) = 4 AND len([x FOR x IN gradient IF isfinite(x)]) = 4
GROUP BY ALL
