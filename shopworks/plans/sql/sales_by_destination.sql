SELECT regexp_replace(lower(c.country), '^\s+|\s+$', '', 'g') AS country,
       count(*) AS order_count,
       CAST(coalesce(sum(o.total_amount) FILTER (o.status = 'completed'), 0) AS DECIMAL(38, 2)) AS completed_revenue,
       count(date_diff('day', CAST(o.order_date AS DATE), CAST(s.actual_delivery AS DATE))) AS delivered_orders,
       avg(date_diff('day', CAST(o.order_date AS DATE), CAST(s.actual_delivery AS DATE))) AS avg_delivery_days
FROM shop_orders o
LEFT JOIN shop_customers c USING (customer_id)
LEFT JOIN shipping s ON s.order_id = o.order_id
GROUP BY 1
