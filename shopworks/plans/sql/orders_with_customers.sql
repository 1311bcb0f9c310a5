SELECT o.order_id, o.customer_id, o.order_date, o.status, o.total_amount, c.first_name, c.last_name, c.email,
       c.country, c.customer_segment
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
