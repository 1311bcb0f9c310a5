WITH lines AS (SELECT DISTINCT * FROM order_items),
s AS (
    SELECT order_id, count(order_item_id) AS order_item_count, sum(quantity)::BIGINT AS total_quantity,
           sum(unit_price * quantity)::DECIMAL(38, 2) AS gross_item_revenue,
           sum(discount_amount) AS total_item_discount_amount, sum(total_price) AS net_item_revenue
    FROM lines GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, o.status, o.subtotal, o.tax_amount, o.shipping_cost,
       o.discount_amount, o.total_amount, o.currency, o.payment_method,
       s.order_id IS NOT NULL AS has_order_items,
       s.order_item_count, s.total_quantity, s.gross_item_revenue, s.total_item_discount_amount,
       s.net_item_revenue,
       (o.subtotal - coalesce(s.net_item_revenue, 0))::DECIMAL(38, 2) AS revenue_variance
FROM shop_orders o LEFT JOIN s ON o.order_id = s.order_id
