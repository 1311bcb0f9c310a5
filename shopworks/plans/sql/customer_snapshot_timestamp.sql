WITH e AS (
    SELECT DISTINCT ON (customer_id, extract_date) *, strptime(extract_date, '%Y-%m-%d')::TIMESTAMP AS as_of
    FROM customer_extracts),
l AS (SELECT *, max(updated_at) OVER (PARTITION BY customer_id ORDER BY as_of
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
             lag(as_of) OVER (PARTITION BY customer_id ORDER BY as_of) AS pa
      FROM e),
v AS (SELECT customer_id, first_name, last_name, email, country, customer_segment, updated_at,
             (updated_at AT TIME ZONE 'UTC') AS valid_from
      FROM l WHERE pa IS NULL OR updated_at > prev_max)
SELECT customer_id, first_name, last_name, email, country, customer_segment, updated_at, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       md5(length(customer_id::VARCHAR) || ':' || customer_id::VARCHAR || '|'
           || length(valid_from::VARCHAR) || ':' || valid_from::VARCHAR) AS scd_id,
       valid_from AS scd_updated_at
FROM v
