SELECT 'null in required event column' AS check_name,
       CAST(count(*) FILTER (WHERE event_id IS NULL OR user_id IS NULL OR event_timestamp IS NULL
                             OR event_name IS NULL) AS BIGINT) AS problems
FROM app_events
