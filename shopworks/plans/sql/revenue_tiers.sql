SELECT order_id, customer_id, order_date, total_amount,
       CASE WHEN total_amount < 100 THEN 'low' WHEN total_amount < 500 THEN 'medium' ELSE 'high' END AS revenue_tier,
       CASE WHEN total_amount < 50 THEN 'low' WHEN total_amount < 200 THEN 'medium' ELSE 'high' END AS revenue_tier_strict
FROM shop_orders WHERE status = 'completed'
