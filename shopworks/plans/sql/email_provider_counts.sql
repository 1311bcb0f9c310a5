WITH l AS (SELECT CASE WHEN email IS NULL THEN NULL
            WHEN email = '' OR strpos(email, '@') = 0 THEN 'Unknown'
            WHEN contains(split_part(email, '@', 2), 'gmail') THEN 'Gmail'
            WHEN contains(split_part(email, '@', 2), 'yahoo') THEN 'Yahoo'
            WHEN contains(split_part(email, '@', 2), 'hotmail') OR contains(split_part(email, '@', 2), 'outlook') THEN 'Microsoft'
            ELSE 'Other' END AS email_provider FROM shop_customers)
SELECT email_provider, count(*) AS customer_count
FROM l WHERE email_provider IS NOT NULL
GROUP BY email_provider
ORDER BY customer_count DESC, email_provider
