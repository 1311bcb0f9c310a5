SELECT customer_id, order_id, order_date, total_amount,
       sum(total_amount) OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS LAST
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38, 2) AS running_total,
       row_number() OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS LAST, order_id)::BIGINT AS order_rank
FROM shop_orders
