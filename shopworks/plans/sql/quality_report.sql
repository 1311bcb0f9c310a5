WITH lines AS (SELECT DISTINCT * FROM order_items),
s AS (
    SELECT order_id, count(order_item_id) AS c, sum(quantity)::BIGINT AS q,
           sum(unit_price * quantity)::DECIMAL(38, 2) AS g, sum(total_price) AS n
    FROM lines GROUP BY order_id),
p AS (
    SELECT order_id, count(payment_id) AS pc, count(*) FILTER (WHERE status = 'completed') AS sc,
           coalesce(sum(amount) FILTER (WHERE status = 'completed'), 0) AS paid,
           max(payment_method) AS pm
    FROM payments GROUP BY order_id),
hub AS (
SELECT o.order_id, o.customer_id, o.order_date, o.status, o.subtotal, o.tax_amount, o.shipping_cost,
       o.discount_amount, o.total_amount, o.currency, o.payment_method,
       s.order_id IS NOT NULL AS has_order_items, s.c AS order_item_count, s.q AS total_quantity,
       s.g AS gross_item_revenue, s.n AS net_item_revenue,
       sh.carrier, sh.shipping_method, sh.shipping_status,
       date_diff('day', try_cast(substr(o.order_date, 1, 10) AS DATE),
                 try_cast(substr(sh.ship_date, 1, 10) AS DATE))::BIGINT AS days_to_ship,
       date_diff('day', try_cast(substr(sh.estimated_delivery, 1, 10) AS DATE),
                 try_cast(substr(sh.actual_delivery, 1, 10) AS DATE))::BIGINT AS days_late,
       coalesce(sh.actual_delivery > sh.estimated_delivery, false) AS is_late,
       sh.actual_delivery IS NOT NULL AS is_delivered,
       CASE WHEN sh.ship_date IS NULL THEN 'not_shipped'
            WHEN sh.actual_delivery < sh.estimated_delivery THEN 'early'
            WHEN sh.actual_delivery = sh.estimated_delivery THEN 'on_time'
            WHEN sh.actual_delivery > sh.estimated_delivery THEN 'late'
            ELSE 'unknown' END AS shipping_performance_bucket,
       p.paid AS total_paid_amount, p.pm AS primary_payment_method, p.pc > p.sc AS has_payment_issue,
       CASE WHEN p.order_id IS NULL THEN NULL
            WHEN p.pc = 0 THEN 'unknown'
            WHEN p.sc = p.pc THEN 'paid'
            WHEN p.sc > 0 THEN 'partially_paid'
            ELSE 'unpaid' END AS payment_status_summary,
       coalesce(o.status = 'completed', false) AS is_completed_order,
       coalesce(o.status = 'cancelled', false) AS is_cancelled_order,
       coalesce(o.status = 'refunded', false) AS is_refunded_order,
       p.sc > 0 AS is_paid,
       CASE WHEN o.total_amount < 50 THEN 'low' WHEN o.total_amount < 200 THEN 'medium'
            ELSE 'high' END AS order_value_tier
FROM shop_orders o
LEFT JOIN s ON o.order_id = s.order_id
LEFT JOIN shipping sh ON o.order_id = sh.order_id
LEFT JOIN p ON o.order_id = p.order_id),
checks AS (
    SELECT 'check_completed_orders_paid' AS check_name, 'error' AS severity,
           count(*) FILTER (WHERE is_completed_order AND is_paid = false) AS failures FROM hub
    UNION ALL SELECT 'check_revenue_variance', 'warn',
           count(*) FILTER (WHERE has_order_items AND abs(subtotal - net_item_revenue) > 0.05) FROM hub
    UNION ALL SELECT 'check_row_count_match', 'error',
           CASE WHEN (SELECT count(*) FROM shop_orders) = (SELECT count(*) FROM hub) THEN 0 ELSE 1 END
    UNION ALL SELECT 'check_conversion_rate', 'error', (
        SELECT count(*) FROM (
            SELECT count(*) FILTER (WHERE coalesce(converted, false))::DOUBLE / count(*) * 100 AS r
            FROM (SELECT DISTINCT ON (session_id) * FROM website_sessions)
            WHERE source IS NOT NULL AND device_type IS NOT NULL GROUP BY source, device_type)
        WHERE r < 0 OR r > 100)),
tests AS (SELECT 'not_null_shop_customers_customer_id' AS test_name, 'shop_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM shop_customers
UNION ALL SELECT 'unique_shop_customers_customer_id', 'shop_customers', 'customer_id', (SELECT count(*) FROM (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))
UNION ALL SELECT 'not_null_shop_orders_order_id' AS test_name, 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS failures FROM shop_orders
UNION ALL SELECT 'unique_shop_orders_order_id', 'shop_orders', 'order_id', (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))
UNION ALL SELECT 'not_null_order_items_order_item_id' AS test_name, 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) FILTER (WHERE order_item_id IS NULL) AS failures FROM order_items
UNION ALL SELECT 'unique_order_items_order_item_id', 'order_items', 'order_item_id', (SELECT count(*) FROM (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1))
UNION ALL SELECT 'not_null_payments_payment_id' AS test_name, 'payments' AS table_name, 'payment_id' AS column_name, count(*) FILTER (WHERE payment_id IS NULL) AS failures FROM payments
UNION ALL SELECT 'unique_payments_payment_id', 'payments', 'payment_id', (SELECT count(*) FROM (SELECT payment_id FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1))
UNION ALL SELECT 'not_null_shipping_order_id' AS test_name, 'shipping' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS failures FROM shipping
UNION ALL SELECT 'unique_shipping_order_id', 'shipping', 'order_id', (SELECT count(*) FROM (SELECT order_id FROM shipping WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))
UNION ALL SELECT 'not_null_products_product_id' AS test_name, 'products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM products
UNION ALL SELECT 'unique_products_product_id', 'products', 'product_id', (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1))
UNION ALL SELECT 'not_null_categories_category_id' AS test_name, 'categories' AS table_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS failures FROM categories
UNION ALL SELECT 'unique_categories_category_id', 'categories', 'category_id', (SELECT count(*) FROM (SELECT category_id FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1))
UNION ALL SELECT 'not_null_reviews_review_id' AS test_name, 'reviews' AS table_name, 'review_id' AS column_name, count(*) FILTER (WHERE review_id IS NULL) AS failures FROM reviews
UNION ALL SELECT 'unique_reviews_review_id', 'reviews', 'review_id', (SELECT count(*) FROM (SELECT review_id FROM reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1))
UNION ALL SELECT 'not_null_website_sessions_session_id' AS test_name, 'website_sessions' AS table_name, 'session_id' AS column_name, count(*) FILTER (WHERE session_id IS NULL) AS failures FROM website_sessions
UNION ALL SELECT 'unique_website_sessions_session_id', 'website_sessions', 'session_id', (SELECT count(*) FROM (SELECT session_id FROM website_sessions WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1))
UNION ALL SELECT 'not_null_shop_orders_customer_id', 'shop_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
UNION ALL SELECT 'not_null_order_items_order_id', 'order_items', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_items
UNION ALL SELECT 'not_null_payments_order_id', 'payments', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM payments
UNION ALL SELECT 'accepted_values_shop_orders_status', 'shop_orders', 'status', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('pending', 'shipped', 'completed', 'cancelled', 'refunded')) FROM shop_orders
UNION ALL SELECT 'accepted_values_payments_status', 'payments', 'status', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('completed', 'pending', 'failed', 'refunded')) FROM payments
UNION ALL SELECT 'accepted_values_shipping_shipping_status', 'shipping', 'shipping_status', count(*) FILTER (WHERE shipping_status IS NOT NULL AND shipping_status NOT IN ('pending', 'shipped', 'in_transit', 'delivered', 'returned')) FROM shipping
UNION ALL SELECT 'accepted_values_products_status', 'products', 'status', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('active', 'discontinued', 'out_of_stock')) FROM products
UNION ALL SELECT 'accepted_values_shop_customers_customer_segment', 'shop_customers', 'customer_segment', count(*) FILTER (WHERE customer_segment IS NOT NULL AND customer_segment NOT IN ('Bronze', 'Silver', 'Gold', 'Platinum')) FROM shop_customers
UNION ALL SELECT 'accepted_values_reviews_rating', 'reviews', 'rating', count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN (1, 2, 3, 4, 5)) FROM reviews
UNION ALL SELECT 'accepted_values_website_sessions_source', 'website_sessions', 'source', count(*) FILTER (WHERE source IS NOT NULL AND source NOT IN ('direct', 'email', 'facebook', 'google', 'instagram', 'referral')) FROM website_sessions
UNION ALL SELECT 'accepted_values_website_sessions_device_type', 'website_sessions', 'device_type', count(*) FILTER (WHERE device_type IS NOT NULL AND device_type NOT IN ('desktop', 'mobile', 'tablet')) FROM website_sessions
UNION ALL SELECT 'relationships_order_items_order_id', 'order_items', 'order_id', count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) FROM order_items
UNION ALL SELECT 'relationships_payments_order_id', 'payments', 'order_id', count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) FROM payments
UNION ALL SELECT 'relationships_shipping_order_id', 'shipping', 'order_id', count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) FROM shipping
UNION ALL SELECT 'relationships_reviews_customer_id', 'reviews', 'customer_id', count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)) FROM reviews
UNION ALL SELECT 'relationships_order_items_product_id', 'order_items', 'product_id', count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) FROM order_items
UNION ALL SELECT 'is_positive_shop_orders_total_amount', 'shop_orders', 'total_amount', count(*) FILTER (WHERE total_amount <= 0) FROM shop_orders),
allc AS (SELECT test_name AS check_name, 'error' AS severity, failures FROM tests UNION ALL SELECT * FROM checks)
SELECT check_name, severity, failures::BIGINT AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM allc
