SELECT customer_id, first_name || ' ' || last_name AS customer_name, email
FROM shop_customers WHERE email LIKE '%gmail.example'
ORDER BY customer_name ASC NULLS LAST, customer_id LIMIT 10
