WITH seg AS (SELECT * FROM (VALUES (1, 'Bronze'), (2, 'Silver'), (3, 'Gold'), (4, 'Platinum')) t(segment_id, customer_segment))
SELECT c.customer_id, c.first_name, c.last_name, c.first_name || ' ' || c.last_name AS full_name, c.email,
       CASE WHEN c.email IS NULL THEN NULL
            WHEN strpos(c.email, '@') = 0 THEN ''
            ELSE split_part(c.email, '@', 2) END AS email_domain,
       c.country, c.customer_segment, seg.segment_id::BIGINT AS segment_id,
       seg.segment_id IS NOT NULL AS is_segment_matched
FROM shop_customers c LEFT JOIN seg ON c.customer_segment = seg.customer_segment
