WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items SEMI JOIN products USING (product_id)),
     n AS (SELECT product_id, count(*) AS n, any_value(product_name) AS name FROM b JOIN products USING (product_id) GROUP BY 1),
     p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n FROM b x JOIN b y
           ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.a AS product_id_a, p.b AS product_id_b, na.name AS product_name_a, nb.name AS product_name_b,
       p.n AS orders_together, p.n / na.n AS share_of_a, p.n / nb.n AS share_of_b
FROM p JOIN n na ON na.product_id = p.a JOIN n nb ON nb.product_id = p.b
