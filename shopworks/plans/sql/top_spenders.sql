SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, count(*) AS order_count,
       sum(o.total_amount) AS total_spent, sum(o.total_amount)::DOUBLE / count(o.total_amount) AS avg_order_value
FROM shop_customers c JOIN shop_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY total_spent DESC NULLS LAST, c.customer_id LIMIT 10
