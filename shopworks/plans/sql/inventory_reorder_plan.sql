SELECT i.product_id, i.warehouse, p.product_name, p.status AS product_status, i.current_stock, i.reorder_point,
       CASE WHEN i.max_stock IS NOT NULL THEN greatest(i.max_stock - i.current_stock, 0) END AS order_quantity,
       CASE WHEN i.max_stock IS NOT NULL THEN greatest(i.max_stock - i.current_stock, 0) END * p.cost AS order_cost,
       i.supplier_id, s.supplier_name, s.lead_time_days
FROM (SELECT DISTINCT * FROM inventory) i
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN suppliers s ON s.supplier_id = i.supplier_id
WHERE i.current_stock <= i.reorder_point
