SELECT 'event referencing missing user' AS check_name, CAST(count(*) AS BIGINT) AS problems
FROM app_events e
WHERE e.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = e.user_id)
