SELECT * FROM (SELECT count(*) AS left_count FROM shop_orders) l,
              (SELECT count(*) AS right_count FROM shop_orders o
               LEFT JOIN shipping s ON o.order_id = s.order_id) r
WHERE left_count <> right_count
