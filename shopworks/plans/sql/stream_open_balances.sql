WITH paid AS (
    SELECT order_id, sum(amount) FILTER (status = 'completed') AS amount, count(*) FILTER (status = 'failed') AS failed
    FROM payments GROUP BY 1
)
SELECT order_id, customer_id, order_date, coalesce(p.amount, 0) AS paid_amount,
       total_amount - coalesce(p.amount, 0) AS open_amount, coalesce(p.failed, 0) AS failed_attempts
FROM shop_orders o LEFT JOIN paid p USING (order_id)
WHERE total_amount - coalesce(p.amount, 0) > 0 AND (status IS NULL OR status NOT IN ('cancelled', 'refunded'))
