WITH lines AS (SELECT DISTINCT * FROM order_items),
v AS (SELECT order_id, sum(unit_price * quantity)::DECIMAL(38, 2) AS items_value FROM lines GROUP BY order_id)
SELECT o.order_id, o.customer_id, c.first_name || ' ' || c.last_name AS customer_name, v.items_value, s.carrier,
       date_diff('day', try_cast(substr(o.order_date, 1, 10) AS DATE),
                 try_cast(substr(s.actual_delivery, 1, 10) AS DATE))::BIGINT AS days_to_delivery
FROM shop_orders o
JOIN shop_customers c ON o.customer_id = c.customer_id
JOIN v ON o.order_id = v.order_id
JOIN shipping s ON o.order_id = s.order_id
