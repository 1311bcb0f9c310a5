WITH extracts AS (
    SELECT DISTINCT customer_id, customer_segment, country, CAST(extract_date AS TIMESTAMP) AS taken FROM customer_extracts
), compared AS (
    SELECT *, row_number() OVER w AS place, lag(customer_segment) OVER w AS old_segment, lag(country) OVER w AS old_country
    FROM extracts WINDOW w AS (PARTITION BY customer_id ORDER BY taken)
), versions AS (
    SELECT customer_id, customer_segment, country, taken AS valid_from,
           lead(taken) OVER (PARTITION BY customer_id ORDER BY taken) AS valid_to
    FROM compared
    WHERE place = 1 OR customer_segment IS DISTINCT FROM old_segment OR country IS DISTINCT FROM old_country
)
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount,
       v.customer_segment AS segment_at_order, v.country AS country_at_order, v.valid_from,
       c.customer_segment AS current_segment, c.country AS current_country
FROM shop_orders o
LEFT JOIN versions v ON v.customer_id = o.customer_id AND v.valid_from <= CAST(o.order_date AS TIMESTAMP)
    AND (v.valid_to IS NULL OR CAST(o.order_date AS TIMESTAMP) < v.valid_to)
LEFT JOIN versions c ON c.customer_id = o.customer_id AND c.valid_to IS NULL
