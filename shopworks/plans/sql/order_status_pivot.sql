SELECT customer_id,
       count(*) FILTER (WHERE status = 'pending') AS pending_count,
       count(*) FILTER (WHERE status = 'shipped') AS shipped_count,
       count(*) FILTER (WHERE status = 'completed') AS completed_count,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_count,
       count(*) FILTER (WHERE status = 'refunded') AS refunded_count
FROM shop_orders GROUP BY customer_id
