WITH lines AS (
    SELECT strftime(try_cast(o.order_date AS TIMESTAMP), '%Y-%m') AS order_month, p.category_id, l.total_price,
           (SELECT sum(r.refund_amount) FROM returns r WHERE r.order_item_id = l.order_item_id
             AND r.return_status IN ('approved', 'processed')) AS refund,
           l.quantity * p.cost AS goods, p.cost
    FROM (SELECT DISTINCT * FROM order_items) l
    JOIN shop_orders o ON o.order_id = l.order_id AND o.status = 'completed'
    LEFT JOIN products p ON p.product_id = l.product_id)
SELECT order_month, l.category_id, c.category_name, coalesce(sum(total_price), 0) AS net_revenue,
       coalesce(sum(refund), 0) AS refunds, coalesce(sum(goods), 0) AS cost_of_goods,
       coalesce(sum(total_price) FILTER (cost IS NULL), 0) AS uncosted_revenue,
       coalesce(sum(total_price), 0) - coalesce(sum(refund), 0) - coalesce(sum(goods), 0) AS margin
FROM lines l LEFT JOIN categories c ON c.category_id = l.category_id
GROUP BY 1, 2, 3
