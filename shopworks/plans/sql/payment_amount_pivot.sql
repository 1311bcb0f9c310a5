SELECT customer_id,
       sum(amount) FILTER (WHERE payment_method = 'credit_card')::DECIMAL(38, 2) AS credit_card_total,
       sum(amount) FILTER (WHERE payment_method = 'paypal')::DECIMAL(38, 2) AS paypal_total,
       sum(amount) FILTER (WHERE payment_method = 'bank_transfer')::DECIMAL(38, 2) AS bank_transfer_total,
       sum(amount) FILTER (WHERE payment_method = 'apple_pay')::DECIMAL(38, 2) AS apple_pay_total,
       sum(amount) FILTER (WHERE payment_method = 'google_pay')::DECIMAL(38, 2) AS google_pay_total
FROM payments WHERE status = 'completed' GROUP BY customer_id
