SELECT date_trunc('month', try_cast(substr(order_date,1,10) AS DATE))::DATE AS month, count(*) AS orders_count, sum(total_amount) AS total_revenue,
       sum(total_amount)::DOUBLE / count(total_amount) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM shop_orders GROUP BY 1 ORDER BY 1 NULLS LAST
