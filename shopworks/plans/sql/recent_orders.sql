SELECT o.order_id, o.order_date, o.total_amount, c.first_name || ' ' || c.last_name AS customer_name, c.email
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
ORDER BY o.order_date DESC NULLS LAST, o.order_id LIMIT 10
