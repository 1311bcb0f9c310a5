WITH s AS (SELECT DISTINCT session_id, customer_id, session_date, source, device_type FROM website_sessions),
     m AS (SELECT o.order_id, max_by(s, (session_date, session_id)) AS s FROM shop_orders o
           JOIN s ON s.customer_id = o.customer_id AND s.session_date::TIMESTAMP <= o.order_date::TIMESTAMP GROUP BY 1)
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, m.s.session_id, m.s.source, m.s.device_type
FROM shop_orders o LEFT JOIN m USING (order_id)
