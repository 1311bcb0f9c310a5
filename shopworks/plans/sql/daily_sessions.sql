WITH s AS (SELECT DISTINCT ON (session_id) session_id, session_date, converted, source FROM website_sessions)
SELECT try_cast(substr(session_date, 1, 10) AS DATE) AS session_day, count(*) AS sessions,
       count(*) FILTER (WHERE coalesce(converted, false)) AS conversions,
       round(count(*) FILTER (WHERE coalesce(converted, false)) * 100.0::DOUBLE / count(*) * 100) / 100 AS conversion_rate,
       count(DISTINCT source) AS unique_sources
FROM s GROUP BY 1 ORDER BY 1
