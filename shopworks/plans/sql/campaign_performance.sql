WITH s AS (SELECT DISTINCT session_id, session_date[:10] AS day, source, converted FROM website_sessions)
SELECT c.campaign_id, any_value(c.campaign_name) AS campaign_name, any_value(c.channel) AS channel, any_value(c.budget) AS budget,
       any_value(100 * c.clicks / nullif(c.actual_impressions, 0)) AS click_rate,
       any_value(100 * c.conversions / nullif(c.clicks, 0)) AS conversion_rate,
       any_value(c.budget::DOUBLE / nullif(c.conversions, 0)) AS cost_per_conversion,
       count(s.session_id) AS site_sessions, count(*) FILTER (WHERE s.converted) AS site_conversions
FROM marketing_campaigns c LEFT JOIN s ON s.source = c.channel AND s.day >= c.start_date AND (c.end_date IS NULL OR s.day <= c.end_date)
GROUP BY c.campaign_id
