WITH dim AS (SELECT p.product_id, c.category_name FROM products p LEFT JOIN categories c ON p.category_id = c.category_id)
SELECT d.category_name, strftime(try_cast(substr(r.review_date, 1, 10) AS DATE), '%Y-%m') AS review_month,
       count(*) AS reviews, sum(r.rating)::DOUBLE / count(*) AS avg_rating,
       count(*) FILTER (WHERE r.rating >= 4)::DOUBLE / count(*) AS positive_share
FROM reviews r LEFT JOIN dim d ON r.product_id = d.product_id
WHERE r.rating IS NOT NULL
GROUP BY 1, 2
