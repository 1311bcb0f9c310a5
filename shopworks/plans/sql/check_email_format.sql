SELECT customer_id, email FROM shop_customers
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+$')
