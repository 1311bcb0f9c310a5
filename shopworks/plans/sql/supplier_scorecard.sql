SELECT s.supplier_id, s.supplier_name, s.rating, s.lead_time_days,
       (SELECT count(*) FROM products p WHERE p.supplier_id = s.supplier_id) AS product_count,
       coalesce(sold.q, 0)::BIGINT AS units_sold, coalesce(sold.r, 0) AS revenue, coalesce(back.n, 0)::BIGINT AS units_returned,
       CASE WHEN sold.q > 0 THEN coalesce(back.n, 0) / sold.q END AS return_rate, stars.mean AS avg_review_rating
FROM suppliers s
LEFT JOIN (SELECT supplier_id, sum(quantity) AS q, sum(total_price) AS r
           FROM (SELECT DISTINCT * FROM order_items) JOIN products USING (product_id) GROUP BY 1) sold USING (supplier_id)
LEFT JOIN (SELECT supplier_id, sum(return_quantity) AS n FROM returns JOIN products USING (product_id)
           WHERE return_status IN ('approved', 'processed') GROUP BY 1) back USING (supplier_id)
LEFT JOIN (SELECT supplier_id, avg(r.rating) AS mean FROM reviews r JOIN products USING (product_id) GROUP BY 1) stars USING (supplier_id)
