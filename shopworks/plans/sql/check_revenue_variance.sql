WITH lines AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT order_id, sum(total_price) AS net_item_revenue FROM lines GROUP BY order_id)
SELECT o.order_id, o.subtotal, s.net_item_revenue, (o.subtotal - s.net_item_revenue)::DECIMAL(38, 2) AS variance
FROM shop_orders o JOIN s ON o.order_id = s.order_id
WHERE abs(o.subtotal - s.net_item_revenue) > 0.05
