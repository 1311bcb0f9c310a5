SELECT product_id, product_name, price FROM products WHERE price > 50 ORDER BY price DESC, product_id
