WITH loc AS (
    SELECT response_id, extracted_at, json_extract(payload, '$.results[0]') AS r
    FROM weather_responses WHERE kind = 'geocoding'),
locations AS (
    SELECT (r->>'id')::BIGINT AS location_id, r->>'name' AS city_name, r->>'country' AS country,
           r->>'country_code' AS country_code, r->>'admin1' AS admin1, (r->>'latitude')::DOUBLE AS latitude,
           (r->>'longitude')::DOUBLE AS longitude, r->>'timezone' AS timezone,
           (r->>'elevation')::DOUBLE AS elevation, (r->>'population')::BIGINT AS population, extracted_at
    FROM loc WHERE r IS NOT NULL),
dim AS (SELECT DISTINCT ON (location_id) * FROM locations ORDER BY location_id, extracted_at DESC)
SELECT * FROM dim
