WITH lines AS (SELECT DISTINCT * FROM order_items),
dim AS (SELECT p.product_id, p.product_name, c.category_name
        FROM products p LEFT JOIN categories c ON p.category_id = c.category_id)
SELECT d.product_id, d.product_name, d.category_name, sum(l.quantity)::BIGINT AS total_quantity_sold,
       sum(l.total_price) AS total_revenue
FROM lines l LEFT JOIN dim d ON l.product_id = d.product_id
GROUP BY d.product_id, d.product_name, d.category_name
