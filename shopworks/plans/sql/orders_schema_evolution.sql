SELECT * FROM shop_orders
UNION ALL SELECT * EXCLUDE (updated_at) FROM order_updates
