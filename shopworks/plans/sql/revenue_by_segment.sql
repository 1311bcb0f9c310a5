SELECT c.customer_segment, count(*) AS number_of_orders, sum(o.total_amount) AS total_revenue,
       sum(o.total_amount)::DOUBLE / count(o.total_amount) AS avg_order_value
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_segment
