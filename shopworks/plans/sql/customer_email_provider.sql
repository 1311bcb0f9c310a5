WITH seg AS (SELECT * FROM (VALUES (1, 'Bronze'), (2, 'Silver'), (3, 'Gold'), (4, 'Platinum')) t(segment_id, customer_segment)),
m AS (
    SELECT customer_id, count(*) AS total_orders,
           sum(total_amount) FILTER (WHERE status = 'completed') AS spent,
           count(total_amount) FILTER (WHERE status = 'completed') AS n_completed,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM shop_orders GROUP BY customer_id),
dim AS (
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.email,
       CASE WHEN c.email IS NULL THEN NULL WHEN strpos(c.email, '@') = 0 THEN ''
            ELSE split_part(c.email, '@', 2) END AS email_domain,
       c.country, c.customer_segment, seg.segment_id::BIGINT AS segment_id,
       coalesce(m.total_orders, 0)::BIGINT AS total_orders,
       coalesce(m.spent, 0)::DECIMAL(38, 2) AS total_spent,
       m.first_order_date, m.last_order_date,
       coalesce(m.spent::DOUBLE / nullif(m.n_completed, 0), 0.0) AS average_order_value,
       coalesce(m.total_orders, 0) > 1 AS is_repeat_customer
FROM shop_customers c
LEFT JOIN seg ON c.customer_segment = seg.customer_segment
LEFT JOIN m ON c.customer_id = m.customer_id)
SELECT customer_id, email, email_domain,
       CASE WHEN email IS NULL THEN NULL
            WHEN email = '' OR strpos(email, '@') = 0 THEN 'Unknown'
            WHEN contains(split_part(email, '@', 2), 'gmail') THEN 'Gmail'
            WHEN contains(split_part(email, '@', 2), 'yahoo') THEN 'Yahoo'
            WHEN contains(split_part(email, '@', 2), 'hotmail') OR contains(split_part(email, '@', 2), 'outlook') THEN 'Microsoft'
            ELSE 'Other' END AS email_provider
FROM dim
