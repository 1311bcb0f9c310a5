WITH RECURSIVE cover(category_id, covered_id) AS (
         SELECT category_id, category_id FROM categories
         UNION SELECT cover.category_id, c.category_id FROM cover JOIN categories c ON c.parent_category_id = cover.covered_id),
     sold AS (SELECT product_id, sum(quantity) AS q, sum(total_price) AS r FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1)
SELECT c.category_id, c.category_name, c.parent_category_id, count(p.product_id) AS product_count,
       coalesce(sum(q), 0)::BIGINT AS total_quantity_sold,
       coalesce(sum(r) FILTER (WHERE p.category_id = c.category_id), 0) AS own_revenue, coalesce(sum(r), 0) AS total_revenue
FROM categories c JOIN cover USING (category_id)
LEFT JOIN products p ON p.category_id = cover.covered_id LEFT JOIN sold USING (product_id)
GROUP BY ALL
