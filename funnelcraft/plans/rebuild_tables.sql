SELECT 'app_users' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM app_users
UNION ALL SELECT 'app_events', CAST(count(*) AS BIGINT) FROM app_events
