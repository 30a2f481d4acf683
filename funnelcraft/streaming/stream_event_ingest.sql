SELECT event_id, user_id, event_timestamp, event_name, received_at, CAST(event_timestamp AS DATE) AS event_date
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY event_id
           ORDER BY received_at, coalesce(event_name, ''), coalesce(user_id, -1),
                    coalesce(event_timestamp, TIMESTAMP '0001-01-01 00:00:00')) AS rn
  FROM app_events WHERE event_id IS NOT NULL
) ranked WHERE rn = 1
