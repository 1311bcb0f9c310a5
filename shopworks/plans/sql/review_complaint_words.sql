WITH rated AS (
    SELECT p.category_id, r.review_id, CAST(r.rating <= 2 AS INT) AS low, lower(r.review_text) AS said
    FROM reviews r LEFT JOIN products p USING (product_id)
    WHERE r.review_text IS NOT NULL AND r.rating IS NOT NULL
), words AS (
    SELECT category_id, low, unnest(list_distinct(regexp_extract_all(said, '\p{L}[\p{L}\p{M}]*'))) AS word FROM rated
), totals AS (
    SELECT category_id, count(*) AS reviews, sum(low) AS low FROM rated GROUP BY ALL
)
SELECT w.category_id, w.word, count(*) AS review_count, CAST(sum(w.low) AS BIGINT) AS low_count,
       (sum(w.low) / count(*)) / nullif(any_value(t.low) / any_value(t.reviews), 0) AS lift
FROM words w JOIN totals t ON t.category_id IS NOT DISTINCT FROM w.category_id
GROUP BY w.category_id, w.word
