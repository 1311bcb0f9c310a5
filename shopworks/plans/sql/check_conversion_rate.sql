WITH s AS (SELECT DISTINCT ON (session_id) * FROM website_sessions),
a AS (SELECT source, device_type,
             count(*) FILTER (WHERE coalesce(converted, false))::DOUBLE / count(*) * 100 AS conversion_rate
      FROM s WHERE source IS NOT NULL AND device_type IS NOT NULL GROUP BY source, device_type)
SELECT source, device_type, conversion_rate FROM a WHERE conversion_rate < 0 OR conversion_rate > 100
