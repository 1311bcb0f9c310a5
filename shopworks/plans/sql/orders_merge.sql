WITH latest AS (
    SELECT * EXCLUDE (updated_at, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM order_updates)
    WHERE rn = 1)
SELECT * FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM latest)
UNION ALL SELECT * FROM latest
