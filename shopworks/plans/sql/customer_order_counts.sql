SELECT c.customer_id, c.first_name, c.last_name, count(o.order_id)::BIGINT AS n_orders
FROM shop_customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
