WITH g AS (SELECT event_name, count(*) AS events FROM app_events GROUP BY 1),
t AS (SELECT sum(events) AS total FROM g)
SELECT event_name, CAST(events AS BIGINT) AS events,
       CAST(CAST((2000 * events + total) // (2 * total) AS DECIMAL(18,0)) / 10 AS DECIMAL(5,1)) AS pct_of_events
FROM g, t ORDER BY events DESC, event_name ASC NULLS FIRST
