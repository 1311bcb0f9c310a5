SELECT o.order_id, o.order_date, s.carrier, s.shipping_method, s.shipping_status, s.ship_date,
       s.estimated_delivery, s.actual_delivery,
       date_diff('day', try_cast(substr(o.order_date, 1, 10) AS DATE),
                 try_cast(substr(s.ship_date, 1, 10) AS DATE))::BIGINT AS days_to_ship,
       date_diff('day', try_cast(substr(s.estimated_delivery, 1, 10) AS DATE),
                 try_cast(substr(s.actual_delivery, 1, 10) AS DATE))::BIGINT AS days_late,
       coalesce(s.actual_delivery > s.estimated_delivery, false) AS is_late,
       s.actual_delivery IS NOT NULL AS is_delivered,
       CASE WHEN s.ship_date IS NULL THEN 'not_shipped'
            WHEN s.actual_delivery < s.estimated_delivery THEN 'early'
            WHEN s.actual_delivery = s.estimated_delivery THEN 'on_time'
            WHEN s.actual_delivery > s.estimated_delivery THEN 'late'
            ELSE 'unknown' END AS shipping_performance_bucket
FROM shop_orders o LEFT JOIN shipping s ON o.order_id = s.order_id
