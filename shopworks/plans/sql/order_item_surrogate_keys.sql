SELECT DISTINCT order_item_id, order_id, product_id,
       md5(concat_ws('|',
           CASE WHEN order_id IS NULL THEN '~' ELSE length(order_id::VARCHAR) || ':' || order_id::VARCHAR END,
           CASE WHEN product_id IS NULL THEN '~' ELSE length(product_id::VARCHAR) || ':' || product_id::VARCHAR END)) AS line_key
FROM (SELECT DISTINCT * FROM order_items)
