WITH c AS (
    SELECT 'not_null' AS rule, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM shop_orders
    UNION ALL SELECT 'not_null', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM shop_orders
    UNION ALL SELECT 'check', 'total_amount', count(*) FILTER (WHERE total_amount < 0) FROM shop_orders
    UNION ALL SELECT 'primary_key', 'order_id',
        (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))
        + (SELECT count(*) FROM shop_orders WHERE order_id IS NULL))
SELECT rule, column_name, failures::BIGINT AS failures FROM c WHERE failures > 0
