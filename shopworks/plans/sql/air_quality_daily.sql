WITH loc AS (
    SELECT response_id, extracted_at, json_extract(payload, '$.results[0]') AS r
    FROM weather_responses WHERE kind = 'geocoding'),
locations AS (
    SELECT (r->>'id')::BIGINT AS location_id, r->>'name' AS city_name, r->>'country' AS country,
           r->>'country_code' AS country_code, r->>'admin1' AS admin1, (r->>'latitude')::DOUBLE AS latitude,
           (r->>'longitude')::DOUBLE AS longitude, r->>'timezone' AS timezone,
           (r->>'elevation')::DOUBLE AS elevation, (r->>'population')::BIGINT AS population, extracted_at
    FROM loc WHERE r IS NOT NULL),
dim AS (SELECT DISTINCT ON (location_id) * FROM locations ORDER BY location_id, extracted_at DESC),
daily_rows_src AS (
    SELECT *, json_array_length(payload, '$.daily.time')::BIGINT AS n FROM weather_responses
    WHERE kind IN ('recent_weather', 'forecast') AND json_extract(payload, '$.daily') IS NOT NULL
      AND json_extract(payload, '$.daily.time') IS NOT NULL),
daily_rows_ok AS (SELECT * FROM daily_rows_src WHERE coalesce(json_array_length(payload, '$.daily.temperature_2m_max'), -1) >= n AND coalesce(json_array_length(payload, '$.daily.temperature_2m_min'), -1) >= n AND coalesce(json_array_length(payload, '$.daily.temperature_2m_mean'), -1) >= n AND coalesce(json_array_length(payload, '$.daily.precipitation_sum'), -1) >= n AND coalesce(json_array_length(payload, '$.daily.rain_sum'), -1) >= n AND coalesce(json_array_length(payload, '$.daily.snowfall_sum'), -1) >= n AND coalesce(json_array_length(payload, '$.daily.wind_speed_10m_max'), -1) >= n),
daily_rows_idx AS (SELECT *, unnest(range(n::BIGINT)) AS i FROM daily_rows_ok),
daily_rows AS (
    SELECT x.kind AS source_name, x.extracted_at, x.location_id, dim.city_name, dim.country_code,
           json_extract_string(x.payload, '$.daily.time[' || x.i || ']') AS date,
           json_extract(x.payload, '$.latitude')::DOUBLE AS latitude,
           json_extract(x.payload, '$.longitude')::DOUBLE AS longitude,
           json_extract_string(x.payload, '$.timezone') AS timezone,
           json_extract_string(x.payload, '$.daily.temperature_2m_max[' || x.i || ']')::DOUBLE AS temperature_2m_max,
           json_extract_string(x.payload, '$.daily.temperature_2m_min[' || x.i || ']')::DOUBLE AS temperature_2m_min,
           json_extract_string(x.payload, '$.daily.temperature_2m_mean[' || x.i || ']')::DOUBLE AS temperature_2m_mean,
           json_extract_string(x.payload, '$.daily.precipitation_sum[' || x.i || ']')::DOUBLE AS precipitation_sum,
           json_extract_string(x.payload, '$.daily.rain_sum[' || x.i || ']')::DOUBLE AS rain_sum,
           json_extract_string(x.payload, '$.daily.snowfall_sum[' || x.i || ']')::DOUBLE AS snowfall_sum,
           json_extract_string(x.payload, '$.daily.wind_speed_10m_max[' || x.i || ']')::DOUBLE AS wind_speed_10m_max
    FROM daily_rows_idx x LEFT JOIN dim ON x.location_id = dim.location_id),
hourly_rows_src AS (
    SELECT *, json_array_length(payload, '$.hourly.time')::BIGINT AS n FROM weather_responses
    WHERE kind IN ('air_quality') AND json_extract(payload, '$.hourly') IS NOT NULL
      AND json_extract(payload, '$.hourly.time') IS NOT NULL),
hourly_rows_ok AS (SELECT * FROM hourly_rows_src WHERE coalesce(json_array_length(payload, '$.hourly.pm10'), -1) >= n AND coalesce(json_array_length(payload, '$.hourly.pm2_5'), -1) >= n AND coalesce(json_array_length(payload, '$.hourly.carbon_monoxide'), -1) >= n AND coalesce(json_array_length(payload, '$.hourly.nitrogen_dioxide'), -1) >= n AND coalesce(json_array_length(payload, '$.hourly.ozone'), -1) >= n AND coalesce(json_array_length(payload, '$.hourly.european_aqi'), -1) >= n),
hourly_rows_idx AS (SELECT *, unnest(range(n::BIGINT)) AS i FROM hourly_rows_ok),
hourly_rows AS (
    SELECT x.kind AS source_name, x.extracted_at, x.location_id, dim.city_name, dim.country_code,
           json_extract_string(x.payload, '$.hourly.time[' || x.i || ']') AS timestamp,
           json_extract(x.payload, '$.latitude')::DOUBLE AS latitude,
           json_extract(x.payload, '$.longitude')::DOUBLE AS longitude,
           json_extract_string(x.payload, '$.timezone') AS timezone,
           json_extract_string(x.payload, '$.hourly.pm10[' || x.i || ']')::DOUBLE AS pm10,
           json_extract_string(x.payload, '$.hourly.pm2_5[' || x.i || ']')::DOUBLE AS pm2_5,
           json_extract_string(x.payload, '$.hourly.carbon_monoxide[' || x.i || ']')::DOUBLE AS carbon_monoxide,
           json_extract_string(x.payload, '$.hourly.nitrogen_dioxide[' || x.i || ']')::DOUBLE AS nitrogen_dioxide,
           json_extract_string(x.payload, '$.hourly.ozone[' || x.i || ']')::DOUBLE AS ozone,
           json_extract_string(x.payload, '$.hourly.european_aqi[' || x.i || ']')::DOUBLE AS european_aqi
    FROM hourly_rows_idx x LEFT JOIN dim ON x.location_id = dim.location_id),
staging AS (
    SELECT DISTINCT ON (location_id, date) location_id, city_name, country_code, date::DATE AS date, extracted_at,
           temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, rain_sum, snowfall_sum, wind_speed_10m_max
    FROM daily_rows WHERE source_name = 'recent_weather' ORDER BY location_id, date, extracted_at DESC),
hourly_latest AS (
    SELECT DISTINCT ON (location_id, timestamp) * FROM hourly_rows ORDER BY location_id, timestamp, extracted_at DESC),
air AS (
    SELECT location_id, substr(timestamp, 1, 10)::DATE AS date, count(*) AS hours,
           avg(pm10) AS pm10, avg(pm2_5) AS pm2_5, avg(carbon_monoxide) AS carbon_monoxide, avg(nitrogen_dioxide) AS nitrogen_dioxide, avg(ozone) AS ozone,
           avg(european_aqi) AS mean_aqi, max(european_aqi) AS max_aqi,
           count(*) FILTER (WHERE european_aqi >= 60) AS poor_hours
    FROM hourly_latest GROUP BY 1, 2)
SELECT * FROM air
