SELECT 'timestamp outside the data window' AS check_name,
       CAST(count(*) FILTER (WHERE CAST(event_timestamp AS DATE) < DATE '2025-09-01'
                             OR CAST(event_timestamp AS DATE) > DATE '2026-02-28') AS BIGINT) AS problems
FROM app_events
