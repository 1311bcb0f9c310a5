SELECT order_id, status,
       coalesce(status = 'pending', false) AS is_pending, coalesce(status = 'shipped', false) AS is_shipped,
       coalesce(status = 'completed', false) AS is_completed, coalesce(status = 'cancelled', false) AS is_cancelled,
       coalesce(status = 'refunded', false) AS is_refunded
FROM shop_orders
