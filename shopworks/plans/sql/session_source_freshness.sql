SELECT 'website_sessions' AS table_name, max(received_at) AS max_loaded_at,
       epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00' - max(received_at)) / 3600.0 AS age_hours,
       CASE WHEN max(received_at) IS NULL THEN 'error'
            WHEN epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00' - max(received_at)) / 3600.0 > 24 THEN 'error'
            WHEN epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00' - max(received_at)) / 3600.0 > 12 THEN 'warn'
            ELSE 'pass' END AS status
FROM website_sessions
