WITH versions AS (
    SELECT *, 'shop_orders' AS source_table, 0 AS place, CAST(order_date AS TIMESTAMP) AS changed_at FROM shop_orders
    UNION ALL
    SELECT * EXCLUDE (updated_at), 'order_updates', 1, updated_at FROM (SELECT DISTINCT * FROM order_updates)
)
SELECT * EXCLUDE (place, changed_at),
       row_number() OVER w AS version,
       changed_at,
       lag(status) OVER w AS previous_status
FROM versions
WINDOW w AS (PARTITION BY order_id ORDER BY place, changed_at)
