SELECT c.customer_id,
       strftime(min(try_cast(o.order_date AS TIMESTAMP)), '%Y-%m') AS cohort_month,
       count(*) FILTER (o.status = 'completed') AS completed_orders,
       coalesce(sum(o.total_amount) FILTER (o.status = 'completed'), 0) AS completed_revenue
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id
