WITH base AS (
    SELECT customer_id, count(*) AS frequency, coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS monetary,
           floor(epoch(TIMESTAMP '2025-01-01 00:00:00' - max(strptime(order_date, '%Y-%m-%d %H:%M:%S'))) / 86400)::BIGINT AS recency_days
    FROM shop_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id),
r AS (
    SELECT *, count(*) OVER () AS n,
           row_number() OVER (ORDER BY recency_days, customer_id) AS rr,
           row_number() OVER (ORDER BY frequency, customer_id) AS fr,
           row_number() OVER (ORDER BY monetary, customer_id) AS mr
    FROM base),
b AS (
    SELECT customer_id, recency_days, frequency, monetary,
           (6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rr - 1) * 5 + n - 2) // (n - 1)) END)::INTEGER AS r_score,
           (CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((fr - 1) * 5 + n - 2) // (n - 1)) END)::INTEGER AS f_score,
           (CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((mr - 1) * 5 + n - 2) // (n - 1)) END)::INTEGER AS m_score
    FROM r)
SELECT *, (r_score + f_score + m_score)::INTEGER AS rfm_score,
       CASE WHEN r_score + f_score + m_score >= 13 THEN 'champion'
            WHEN r_score + f_score + m_score >= 10 THEN 'loyal'
            WHEN r_score + f_score + m_score >= 7 THEN 'at_risk' ELSE 'lost' END AS segment
FROM b
