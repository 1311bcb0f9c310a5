SELECT DISTINCT * FROM website_sessions
