WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY CAST(order_date AS TIMESTAMP) NULLS LAST, order_id) AS place
    FROM shop_orders
)
SELECT coupon_code, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       count(*) FILTER (place = 1 AND customer_id IS NOT NULL AND order_date IS NOT NULL) AS new_customers,
       CAST(coalesce(sum(total_amount) FILTER (status = 'completed'), 0) AS DECIMAL(38, 2)) AS completed_revenue,
       CAST(sum(discount_amount) AS DECIMAL(38, 2)) AS discount_total,
       avg(total_amount) AS average_order_value
FROM numbered
GROUP BY coupon_code
