WITH p AS (
    SELECT order_id,
           count(payment_id) AS payment_count,
           count(*) FILTER (WHERE status = 'completed') AS successful_payment_count,
           coalesce(sum(amount) FILTER (WHERE status = 'completed'), 0) AS total_paid_amount,
           max(payment_method) AS primary_payment_method
    FROM payments
    GROUP BY order_id)
SELECT order_id, payment_count, successful_payment_count, total_paid_amount, primary_payment_method,
       successful_payment_count > 0 AS has_successful_payment,
       payment_count > successful_payment_count AS has_payment_issue,
       CASE WHEN payment_count = 0 THEN 'unknown'
            WHEN successful_payment_count = payment_count THEN 'paid'
            WHEN successful_payment_count > 0 THEN 'partially_paid'
            ELSE 'unpaid' END AS payment_status_summary
FROM p
