SELECT 'duplicate event_id' AS check_name, CAST(count(*) - count(DISTINCT event_id) AS BIGINT) AS problems FROM app_events
