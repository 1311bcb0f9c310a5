SELECT strftime(try_cast(substr(order_date,1,10) AS DATE), '%Y-%m') AS period_label, count(*) AS order_count, sum(total_amount) AS revenue
FROM shop_orders GROUP BY 1
