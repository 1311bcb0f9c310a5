WITH s AS (SELECT DISTINCT ON (session_id) * FROM website_sessions),
a AS (
    SELECT source, device_type, count(*) AS total_sessions,
           count(*) FILTER (WHERE coalesce(converted, false)) AS conversions,
           sum(page_views)::DOUBLE / count(page_views) AS avg_page_views,
           sum(session_duration_seconds)::DOUBLE / count(session_duration_seconds) AS avg_duration_seconds,
           count(*) FILTER (WHERE coalesce(is_bounce, false))::DOUBLE / count(*) * 100 AS bounce_rate,
           count(*) FILTER (WHERE coalesce(converted, false))::DOUBLE / count(*) * 100 AS conversion_rate
    FROM s WHERE source IS NOT NULL AND device_type IS NOT NULL
    GROUP BY source, device_type)
SELECT *, CASE WHEN conversion_rate >= 10 THEN 'high_performing' WHEN conversion_rate >= 5 THEN 'average'
               ELSE 'low_performing' END AS channel_quality
FROM a
