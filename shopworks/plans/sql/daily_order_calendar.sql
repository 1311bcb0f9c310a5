WITH d AS (SELECT customer_id, try_cast(substr(order_date,1,10) AS DATE) AS day, total_amount FROM shop_orders
           WHERE customer_id IS NOT NULL AND try_cast(substr(order_date,1,10) AS DATE) IS NOT NULL),
span AS (SELECT customer_id, min(day) AS f, max(day) AS l FROM d GROUP BY customer_id),
cal AS (SELECT customer_id, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS calendar_date FROM span),
per AS (SELECT customer_id, day, count(*) AS n, sum(total_amount) AS r FROM d GROUP BY customer_id, day)
SELECT c.customer_id, c.calendar_date, coalesce(p.n, 0)::BIGINT AS orders, coalesce(p.r, 0)::DECIMAL(38, 2) AS revenue
FROM cal c LEFT JOIN per p ON c.customer_id = p.customer_id AND c.calendar_date = p.day
