WITH lines AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT product_id, count(order_id) AS t, sum(total_price) AS total_revenue FROM lines GROUP BY product_id)
SELECT p.product_id, p.product_name, p.price, coalesce(s.t, 0)::BIGINT AS times_ordered, s.total_revenue
FROM products p LEFT JOIN s ON p.product_id = s.product_id
ORDER BY s.total_revenue DESC NULLS LAST, p.product_id LIMIT 10
