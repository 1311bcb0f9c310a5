WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_date, payment_id) AS k FROM payments),
per_order AS (
    SELECT order_id, count(*) AS attempts,
           min(k) FILTER (WHERE status = 'failed') AS first_fail,
           max(k) FILTER (WHERE status = 'completed') AS last_ok
    FROM ranked GROUP BY order_id),
fail_method AS (SELECT r.order_id, r.payment_method FROM ranked r JOIN per_order p
                ON r.order_id = p.order_id AND r.k = p.first_fail)
SELECT f.payment_method AS failed_method, count(*) AS orders_with_failure,
       count(*) FILTER (WHERE coalesce(p.last_ok > p.first_fail, false)) AS recovered_orders,
       count(*) FILTER (WHERE coalesce(p.last_ok > p.first_fail, false))::DOUBLE / count(*) AS recovery_rate,
       avg(p.attempts) AS avg_attempts
FROM per_order p JOIN fail_method f ON p.order_id = f.order_id
WHERE p.first_fail IS NOT NULL
GROUP BY 1
