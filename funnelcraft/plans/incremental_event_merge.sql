SELECT event_id, user_id, event_timestamp, event_name, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC) AS rn
      FROM app_events WHERE event_id IS NOT NULL) ranked
WHERE rn = 1
