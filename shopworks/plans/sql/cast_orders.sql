SELECT order_id, customer_id, try_cast(substr(order_date,1,10) AS DATE) AS order_date, status, subtotal, tax_amount, shipping_cost, discount_amount,
       try_cast(total_amount AS DECIMAL(10, 2)) AS total_amount, currency, payment_method, shipping_address_id,
       billing_address_id, coupon_code
FROM shop_orders
