SELECT 'app_users' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM app_users
UNION ALL SELECT 'app_events', CAST(count(*) AS BIGINT) FROM app_events
UNION ALL SELECT 'metric_docs', CAST(count(*) AS BIGINT) FROM metric_docs
UNION ALL SELECT 'briefs', CAST(count(*) AS BIGINT) FROM briefs
UNION ALL SELECT 'provider_limits', CAST(count(*) AS BIGINT) FROM provider_limits
UNION ALL SELECT 'segment_factors', CAST(count(*) AS BIGINT) FROM segment_factors
