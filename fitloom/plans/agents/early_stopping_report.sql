WITH checks AS (
    SELECT user_id AS run_id, value AS loss, row_number() OVER earlier - 1 AS step,
        coalesce(value < min(value) OVER earlier, true) AS improves
    FROM (SELECT DISTINCT user_id, ts, event_id, value FROM events)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
    WINDOW earlier AS (PARTITION BY user_id ORDER BY ts, event_id, value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), runs AS (
    SELECT run_id, count(*) AS n_checks, min(step) FILTER (step - last_improved = 21) AS stop_step
    FROM (SELECT *, max(step) FILTER (improves) OVER (PARTITION BY run_id ORDER BY step) AS last_improved FROM checks)
    GROUP BY run_id
)
SELECT run_id, n_checks, stop_step, max(step) AS best_step, min(loss) AS best_loss
FROM runs JOIN checks USING (run_id)
WHERE improves AND step < coalesce(stop_step, n_checks)
GROUP BY ALL
