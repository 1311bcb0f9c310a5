WITH sold AS (SELECT product_id, sum(quantity) AS n FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
     back AS (SELECT product_id, sum(return_quantity) AS n FROM returns
              WHERE return_status IN ('approved', 'processed') GROUP BY 1),
     p AS (SELECT p.product_id, p.product_name, p.category_id,
                  coalesce(sold.n, 0)::BIGINT AS sold_units, coalesce(back.n, 0)::BIGINT AS returned_units
           FROM products p LEFT JOIN sold USING (product_id) LEFT JOIN back USING (product_id))
SELECT p.product_id, p.product_name, p.category_id, c.category_name, sold_units, returned_units,
       CASE WHEN sold_units > 0 THEN returned_units / sold_units END AS return_rate,
       CASE WHEN sum(sold_units) OVER w > 0 THEN (sum(returned_units) OVER w) / (sum(sold_units) OVER w) END
           AS category_return_rate
FROM p LEFT JOIN categories c ON c.category_id = p.category_id
WINDOW w AS (PARTITION BY p.category_id)
