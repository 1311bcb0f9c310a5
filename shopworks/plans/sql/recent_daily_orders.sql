SELECT try_cast(substr(order_date,1,10) AS DATE) AS order_day, count(*) AS daily_orders, sum(total_amount) AS daily_revenue
FROM shop_orders WHERE try_cast(substr(order_date,1,10) AS DATE) >= DATE '2025-01-01' - INTERVAL 30 DAY
GROUP BY 1 ORDER BY 1
