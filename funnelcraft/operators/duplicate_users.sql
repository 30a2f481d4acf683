SELECT 'duplicate user_id' AS check_name, CAST(count(*) - count(DISTINCT user_id) AS BIGINT) AS problems FROM app_users
