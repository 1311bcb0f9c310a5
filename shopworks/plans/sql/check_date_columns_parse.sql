WITH v AS (
    SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, order_date AS value, 'ts' AS kind FROM shop_orders
    UNION ALL SELECT 'payments', 'payment_date', payment_date, 'ts' FROM payments
    UNION ALL SELECT 'shipping', 'ship_date', ship_date, 'ts' FROM shipping
    UNION ALL SELECT 'shipping', 'estimated_delivery', estimated_delivery, 'ts' FROM shipping
    UNION ALL SELECT 'shipping', 'actual_delivery', actual_delivery, 'ts' FROM shipping
    UNION ALL SELECT 'website_sessions', 'session_date', session_date, 'ts' FROM website_sessions
    UNION ALL SELECT 'reviews', 'review_date', review_date, 'date' FROM reviews
    UNION ALL SELECT 'products', 'created_date', created_date, 'date' FROM products)
SELECT table_name, column_name, value FROM v
WHERE value IS NOT NULL AND NOT (
    CASE WHEN kind = 'date' THEN regexp_full_match(value, '\d{4}-\d{2}-\d{2}')
                                 AND try_strptime(value, '%Y-%m-%d') IS NOT NULL
         ELSE (regexp_full_match(value, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
               AND try_strptime(value, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
              OR (regexp_full_match(value, '\d{4}-\d{2}-\d{2}') AND try_strptime(value, '%Y-%m-%d') IS NOT NULL)
    END)
