WITH first_copy AS (
  SELECT event_name, row_number() OVER (
           PARTITION BY event_id
           ORDER BY received_at, coalesce(event_name, ''), coalesce(user_id, -1),
                    coalesce(event_timestamp, TIMESTAMP '0001-01-01 00:00:00')) AS rn
  FROM app_events WHERE event_id IS NOT NULL
)
SELECT event_name, CAST(count(*) AS BIGINT) AS events FROM first_copy WHERE rn = 1 GROUP BY event_name
ORDER BY events DESC, event_name ASC NULLS FIRST
