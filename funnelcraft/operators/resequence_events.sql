SELECT CAST(row_number() OVER (ORDER BY event_timestamp ASC NULLS LAST, user_id ASC NULLS LAST,
                                        event_id ASC NULLS LAST, received_at ASC NULLS LAST) AS BIGINT) AS new_id,
       event_id AS old_event_id, event_timestamp, user_id
FROM app_events
