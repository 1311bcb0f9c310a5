SELECT strftime(try_cast(substr(order_date,1,10) AS DATE), '%Y-%m') AS order_month,
       count(*) AS order_count,
       sum(total_amount) AS gross_revenue,
       coalesce(sum(CASE WHEN status = 'completed' THEN total_amount END), 0) AS completed_revenue,
       coalesce(sum(CASE WHEN status IN ('cancelled', 'refunded') THEN total_amount END), 0)
           AS cancelled_or_refunded_revenue,
       sum(total_amount)::DOUBLE / count(total_amount) AS average_order_value
FROM shop_orders
GROUP BY 1
ORDER BY 1 NULLS LAST
