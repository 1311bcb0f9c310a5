SELECT customer_id, count(*) AS order_count
FROM shop_orders GROUP BY customer_id
ORDER BY order_count DESC, customer_id ASC NULLS LAST LIMIT 5
