SELECT customer_id, count(*) AS total_payments, sum(amount)::DECIMAL(38, 2) AS total_paid,
       count(*) FILTER (WHERE payment_method = 'credit_card') AS credit_card_count,
       count(*) FILTER (WHERE payment_method = 'paypal') AS paypal_count,
       count(*) FILTER (WHERE payment_method = 'bank_transfer') AS bank_transfer_count,
       count(*) FILTER (WHERE payment_method = 'apple_pay') AS apple_pay_count,
       count(*) FILTER (WHERE payment_method = 'google_pay') AS google_pay_count
FROM payments WHERE status = 'completed' GROUP BY customer_id
