-- Brute force: for every day, the events on or before it and the per-user flags they give.
WITH days AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2025-10-01', DATE '2026-02-28', INTERVAL 1 DAY) t(d)
), acc AS (
  SELECT user_id, signup_date
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY exported_at DESC) AS rn
        FROM app_users WHERE signup_date IS NOT NULL AND user_id IS NOT NULL) ranked
  WHERE rn = 1
), ev AS (
  SELECT user_id, event_timestamp AS ts, event_name AS name, CAST(event_timestamp AS DATE) AS d
  FROM app_events
  WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_name IS NOT NULL
    AND CAST(event_timestamp AS DATE) BETWEEN DATE '2025-09-01' AND DATE '2026-02-28'
), horizon AS (
  SELECT days.as_of, max(ev.d) AS data_end FROM days LEFT JOIN ev ON ev.d <= days.as_of GROUP BY days.as_of
), per_user AS (
  SELECT days.as_of, a.user_id,
         min(e.ts) FILTER (WHERE e.name = 'onboarding_completed') AS f_completed,
         min(e.ts) FILTER (WHERE e.name = 'core_feature_used') AS f_core,
         min(e.ts) FILTER (WHERE e.name = 'subscription_started') AS f_sub,
         count(*) FILTER (WHERE e.name <> 'subscription_cancelled' AND e.d - a.signup_date BETWEEN 22 AND 28) AS w4
  FROM days JOIN acc a ON true JOIN ev e ON e.user_id = a.user_id AND e.d <= days.as_of
  GROUP BY days.as_of, a.user_id
), flags AS (
  SELECT h.as_of,
         a.signup_date <= h.data_end - 28 AS elig,
         coalesce(CAST(p.f_completed AS DATE) - a.signup_date <= 7, false) AS act,
         coalesce(CAST(p.f_sub AS DATE) - a.signup_date <= 28, false) AS conv,
         coalesce(p.w4 > 0, false) AS ret,
         coalesce(CAST(p.f_core AS DATE) - a.signup_date <= 28, false) AS core
  FROM horizon h CROSS JOIN acc a LEFT JOIN per_user p ON p.as_of = h.as_of AND p.user_id = a.user_id
), c AS (
  SELECT as_of, count(*) FILTER (WHERE elig) AS e, count(*) FILTER (WHERE elig AND act) AS a1,
         count(*) FILTER (WHERE elig AND conv) AS a2, count(*) FILTER (WHERE elig AND ret) AS a3,
         count(*) FILTER (WHERE elig AND act AND core) AS a4
  FROM flags GROUP BY as_of
), k AS (
  SELECT as_of, 'Activation rate' AS metric_name, 1 AS display_order, a1 AS n, e AS d FROM c
  UNION ALL SELECT as_of, 'Conversion rate', 2, a2, e FROM c
  UNION ALL SELECT as_of, 'Week-4 retention', 3, a3, e FROM c
  UNION ALL SELECT as_of, 'Core feature adoption', 4, a4, a1 FROM c
)
SELECT as_of, metric_name, CAST(display_order AS INTEGER) AS display_order,
       CASE WHEN d = 0 THEN NULL
            ELSE CAST(CAST((20000 * n + d) // (2 * d) AS DECIMAL(18,0)) / 10000 AS DECIMAL(10,4)) END AS metric_value,
       CAST(d AS BIGINT) AS denominator
FROM k ORDER BY as_of, display_order
