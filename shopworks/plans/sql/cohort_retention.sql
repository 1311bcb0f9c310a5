WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', try_cast(substr(order_date, 1, 10) AS DATE))::DATE AS order_month
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND try_cast(substr(order_date, 1, 10) AS DATE) IS NOT NULL),
first AS (SELECT customer_id, min(order_month) AS cohort_month FROM active GROUP BY customer_id),
per AS (
    SELECT f.cohort_month, date_diff('month', f.cohort_month, a.order_month)::INTEGER AS months_since_first,
           count(*) AS customers
    FROM active a JOIN first f ON a.customer_id = f.customer_id GROUP BY 1, 2),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT p.cohort_month, p.months_since_first, p.customers, s.cohort_size,
       p.customers::DOUBLE / s.cohort_size AS retention_rate
FROM per p JOIN sizes s ON p.cohort_month = s.cohort_month
