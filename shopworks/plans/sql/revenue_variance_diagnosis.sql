WITH lines AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT order_id, sum(total_price) AS net_item_revenue FROM lines GROUP BY order_id),
v AS (SELECT o.order_id, o.subtotal, s.net_item_revenue, o.discount_amount,
             (o.subtotal - s.net_item_revenue)::DECIMAL(38, 2) AS variance
      FROM shop_orders o JOIN s ON o.order_id = s.order_id)
SELECT order_id, subtotal, net_item_revenue, discount_amount, variance,
       CASE WHEN abs(variance - discount_amount) < 0.05 THEN 'Discount Discrepancy' ELSE 'Other Issue' END AS diagnosis
FROM v WHERE abs(variance) > 0.05
ORDER BY abs(variance) DESC, order_id LIMIT 20
