WITH lines AS (SELECT DISTINCT * FROM order_items)
SELECT order_id,
       count(order_item_id) AS order_item_count,
       sum(quantity)::BIGINT AS total_quantity,
       sum(unit_price * quantity)::DECIMAL(38, 2) AS gross_item_revenue,
       sum(discount_amount) AS total_item_discount_amount,
       sum(total_price) AS net_item_revenue,
       CASE WHEN sum(quantity) = 0 THEN NULL
            ELSE sum(unit_price * quantity)::DOUBLE / sum(quantity)::DOUBLE END AS avg_unit_price
FROM lines
GROUP BY order_id
