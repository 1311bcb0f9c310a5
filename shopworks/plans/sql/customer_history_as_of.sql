WITH e AS (
    SELECT DISTINCT ON (customer_id, extract_date) customer_id, extract_date, customer_segment, country,
           strptime(extract_date, '%Y-%m-%d') AS as_of
    FROM customer_extracts),
l AS (SELECT *, lag(customer_segment) OVER w AS ps, lag(country) OVER w AS pc,
             lag(as_of) OVER w AS pa
      FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY as_of)),
v AS (SELECT customer_id, customer_segment, country, as_of AS valid_from
      FROM l WHERE pa IS NULL OR ps IS DISTINCT FROM customer_segment OR pc IS DISTINCT FROM country),
h AS (SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to FROM v)
SELECT customer_id, customer_segment, country, valid_from, valid_to FROM h
WHERE valid_from <= TIMESTAMP '2024-06-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2024-06-01 00:00:00' < valid_to)
