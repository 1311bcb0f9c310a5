SELECT p.product_id, p.product_name, p.supplier_id, p.price, p.cost, p.sku, p.status, p.is_featured,
       c.category_name
FROM products p LEFT JOIN categories c ON p.category_id = c.category_id
