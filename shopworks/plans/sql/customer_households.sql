WITH RECURSIVE contacts AS (
    SELECT customer_id, 'phone' AS kind, regexp_replace(lower(phone), '^\s+|\s+$', '', 'g') AS value FROM shop_customers
    UNION
    SELECT customer_id, 'email', regexp_replace(lower(email), '^\s+|\s+$', '', 'g') FROM shop_customers
), links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM contacts a JOIN contacts b USING (kind, value) WHERE value <> ''
), reached AS (
    SELECT customer_id, customer_id AS member FROM shop_customers
    UNION
    SELECT r.customer_id, l.other FROM reached r JOIN links l ON l.customer_id = r.member
), households AS (
    SELECT customer_id, min(member) AS household_id, count(*) AS household_size FROM reached GROUP BY 1
), spent AS (
    SELECT household_id, sum(total_amount) AS revenue
    FROM households JOIN shop_orders USING (customer_id) WHERE status = 'completed' GROUP BY 1
)
SELECT customer_id, household_id, household_size, coalesce(revenue, 0) AS household_revenue
FROM households LEFT JOIN spent USING (household_id)
