SELECT c.customer_segment, date_trunc('month', try_cast(substr(o.order_date, 1, 10) AS DATE))::DATE AS order_month,
       count(*) AS orders, sum(o.total_amount) AS revenue,
       sum(o.total_amount)::DOUBLE / count(o.total_amount) AS avg_order_value
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2
