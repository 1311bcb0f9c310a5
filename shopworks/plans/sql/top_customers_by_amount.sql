SELECT customer_id, count(*) AS total_orders, sum(total_amount) AS total_amount,
       sum(total_amount)::DOUBLE / count(total_amount) AS avg_order_value, max(order_date) AS last_order_date
FROM shop_orders GROUP BY customer_id
ORDER BY total_amount DESC NULLS LAST, customer_id ASC NULLS LAST LIMIT 10
