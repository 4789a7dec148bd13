WITH moves AS (
    SELECT DISTINCT * REPLACE (if(isfinite(reward), reward, 0) AS reward) FROM agent_moves
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY step_no) AS place FROM moves
), credited AS (
    SELECT own.episode_id, own.step_no, sum(later.reward * 0.95::DOUBLE ^ (later.place - own.place)) AS discounted_return
    FROM numbered AS own JOIN numbered AS later ON later.episode_id = own.episode_id AND later.place >= own.place
    GROUP BY ALL
)
SELECT *,
    (discounted_return - avg(discounted_return) OVER ()) / nullif(stddev_pop(discounted_return) OVER (), 0)
        AS normalised_return
FROM credited
