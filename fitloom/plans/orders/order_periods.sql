WITH dated AS (
    SELECT date_trunc('month', o_orderdate)::TIMESTAMP AS opening, o_orderkey, o_totalprice FROM orders
), months AS (
    SELECT opening, opening + INTERVAL 9 MONTHS AS later, last_day(opening) AS closing,
        date_trunc('quarter', opening) + INTERVAL 3 MONTHS AS next_quarter
    FROM (SELECT unnest(generate_series(min(opening), max(opening), INTERVAL 1 MONTH)) AS opening FROM dated)
)
SELECT opening::DATE AS month_start, count(o_orderkey) AS n_orders,
    coalesce(sum(o_totalprice) FILTER (isfinite(o_totalprice)), 0) AS revenue,
    year(opening) || 'Q' || quarter(opening) AS quarter_label, year(later) || 'Q' || quarter(later) AS quarter_plus_3,
    (next_quarter - INTERVAL 1 MONTH)::DATE AS quarter_last_month, next_quarter - INTERVAL 1 HOUR AS quarter_last_hour,
    closing - greatest(isodow(closing) - 5, 0)::INT + INTERVAL 9 HOURS AS last_business_morning
FROM months LEFT JOIN dated USING (opening)
GROUP BY opening, later, closing, next_quarter
