WITH s AS (
    SELECT sh.carrier, sh.shipping_method,
           coalesce(sh.actual_delivery > sh.estimated_delivery, false) AS is_late,
           date_diff('day', try_cast(substr(o.order_date, 1, 10) AS DATE),
                     try_cast(substr(sh.ship_date, 1, 10) AS DATE)) AS dts,
           date_diff('day', try_cast(substr(sh.estimated_delivery, 1, 10) AS DATE),
                     try_cast(substr(sh.actual_delivery, 1, 10) AS DATE)) AS dl
    FROM shop_orders o LEFT JOIN shipping sh ON o.order_id = sh.order_id
    WHERE sh.carrier IS NOT NULL)
SELECT carrier, shipping_method, count(*) AS total_shipments,
       count(*) FILTER (WHERE NOT is_late) AS on_time_count,
       count(*) FILTER (WHERE is_late) AS late_count,
       round(count(*) FILTER (WHERE NOT is_late) * 100.0::DOUBLE / count(*) * 100) / 100 AS on_time_rate,
       round(sum(dts)::DOUBLE / count(dts) * 100) / 100 AS avg_days_to_ship,
       round(sum(dl) FILTER (WHERE is_late)::DOUBLE / count(dl) FILTER (WHERE is_late) * 100) / 100 AS avg_days_late
FROM s GROUP BY carrier, shipping_method
