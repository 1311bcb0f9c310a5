WITH a AS (
    SELECT product_id, sum(rating)::DOUBLE / count(rating) AS av, count(*) AS review_count,
           count(*) FILTER (WHERE rating >= 4) AS positive_count,
           count(*) FILTER (WHERE rating <= 2) AS negative_count,
           coalesce(sum(helpful_votes), 0)::BIGINT AS total_helpful_votes
    FROM reviews WHERE rating IS NOT NULL GROUP BY product_id)
SELECT a.product_id, p.product_name, p.price, round(a.av * 100) / 100 AS avg_rating, a.review_count,
       a.positive_count, a.negative_count,
       round(a.positive_count * 100.0::DOUBLE / a.review_count * 10) / 10 AS pct_positive,
       a.total_helpful_votes,
       CASE WHEN round(a.av * 100) / 100 >= 4 THEN 'well_reviewed'
            WHEN round(a.av * 100) / 100 >= 3 THEN 'mixed' ELSE 'poorly_reviewed' END AS review_tier
FROM a LEFT JOIN products p ON a.product_id = p.product_id
