WITH s AS (
    SELECT order_id, customer_id, order_date, status,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS LAST, order_id) AS n,
           lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS LAST, order_id) AS prev
    FROM shop_orders),
seq AS (
SELECT order_id, customer_id, order_date, status, n::BIGINT AS customer_order_number,
       n = 1 AS is_first_order, prev AS previous_order_date,
       date_diff('day', try_cast(substr(prev, 1, 10) AS DATE), try_cast(substr(order_date,1,10) AS DATE))::BIGINT AS days_since_previous_order,
       CASE WHEN n = 1 THEN 'new' WHEN n <= 3 THEN 'returning' ELSE 'loyal' END AS customer_lifecycle_stage
FROM s)
SELECT * FROM seq
