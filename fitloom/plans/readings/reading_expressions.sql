SELECT reading_id, t * t AS t_squared, CASE WHEN t >= 0 THEN sqrt(t) END AS t_root,
    CASE WHEN t > 0 THEN ln(t) END AS t_log, sign(t)::DOUBLE AS t_sign, ceil(t) AS t_ceiling, t - trunc(t) AS t_fraction,
    floor(t / 4) AS t_quotient, t - 4 * t_quotient AS t_remainder, greatest(t, 0) AS t_clipped
FROM (SELECT DISTINCT reading_id, temperature AS t FROM readings)
WHERE isfinite(t) AND t < 10
