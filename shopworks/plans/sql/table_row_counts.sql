SELECT 'stg_customers' AS table_name, count(*) AS total_rows FROM shop_customers
UNION ALL SELECT 'stg_orders', count(*) FROM shop_orders
UNION ALL SELECT 'stg_order_items', count(*) FROM order_items
UNION ALL SELECT 'stg_payments', count(*) FROM payments
UNION ALL SELECT 'stg_shipping', count(*) FROM shipping
UNION ALL SELECT 'stg_products', count(*) FROM products
