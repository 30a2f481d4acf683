SELECT CAST(event_timestamp AS DATE) AS event_date, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM app_events
WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_name IS NOT NULL
  AND CAST(event_timestamp AS DATE) BETWEEN DATE '2025-09-01' AND DATE '2026-02-28'
  AND event_name <> 'subscription_cancelled'
GROUP BY 1 ORDER BY 1
