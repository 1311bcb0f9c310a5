WITH last AS (SELECT customer_id, max(try_cast(substr(order_date,1,10) AS DATE)) AS last_order_date FROM shop_orders GROUP BY customer_id)
SELECT c.customer_id, c.first_name, c.last_name, c.email, l.last_order_date,
       date_diff('day', l.last_order_date, DATE '2025-01-01')::BIGINT AS days_since_last_order
FROM shop_customers c JOIN last l ON c.customer_id = l.customer_id
WHERE l.last_order_date < DATE '2025-01-01' - INTERVAL 90 DAY
ORDER BY days_since_last_order DESC, c.customer_id
