-- The per-user chain with events dated after 2026-01-31 removed.
WITH acc AS (
  SELECT user_id, signup_date, country, plan, device, company_size, acquisition_channel
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY exported_at DESC) AS rn
        FROM app_users WHERE signup_date IS NOT NULL AND user_id IS NOT NULL) ranked
  WHERE rn = 1
), ev AS (
  SELECT user_id, event_id, event_timestamp AS ts, event_name AS name,
         CAST(event_timestamp AS DATE) AS d
  FROM app_events
  WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_name IS NOT NULL
    AND CAST(event_timestamp AS DATE) BETWEEN DATE '2025-09-01' AND DATE '2026-02-28'
    AND CAST(event_timestamp AS DATE) <= DATE '2026-01-31'
), horizon AS (
  SELECT max(d) AS data_end FROM ev
), per_user AS (
  SELECT a.user_id,
         min(e.ts) FILTER (WHERE e.name = 'onboarding_started') AS f_started,
         min(e.ts) FILTER (WHERE e.name = 'onboarding_completed') AS f_completed,
         min(e.ts) FILTER (WHERE e.name = 'core_feature_used') AS f_core,
         min(e.ts) FILTER (WHERE e.name = 'subscription_started') AS f_sub,
         count(*) FILTER (WHERE e.name <> 'subscription_cancelled'
                          AND e.d - a.signup_date BETWEEN 22 AND 28) AS w4
  FROM acc a JOIN ev e ON e.user_id = a.user_id
  GROUP BY a.user_id
), user_funnel AS (
  SELECT a.user_id, a.signup_date, CAST(date_trunc('month', a.signup_date) AS DATE) AS signup_month,
         a.country, a.plan, a.device, a.company_size, a.acquisition_channel,
         a.signup_date <= h.data_end - 28 AS is_eligible,
         coalesce(CAST(p.f_started AS DATE) - a.signup_date <= 28, false) AS started_onboarding,
         coalesce(CAST(p.f_completed AS DATE) - a.signup_date <= 28, false) AS completed_onboarding,
         coalesce(CAST(p.f_core AS DATE) - a.signup_date <= 28, false) AS used_core_feature,
         coalesce(CAST(p.f_sub AS DATE) - a.signup_date <= 28, false) AS converted,
         coalesce(CAST(p.f_completed AS DATE) - a.signup_date <= 7, false) AS is_activated,
         coalesce(CAST(p.f_core AS DATE) - a.signup_date <= 7, false) AS adopted_core_feature_early,
         coalesce(p.w4 > 0, false) AS retained_week_4
  FROM acc a LEFT JOIN per_user p ON p.user_id = a.user_id CROSS JOIN horizon h
)
, c AS (
  SELECT count(*) FILTER (WHERE is_eligible) AS elig,
         count(*) FILTER (WHERE is_eligible AND is_activated) AS act,
         count(*) FILTER (WHERE is_eligible AND converted) AS conv,
         count(*) FILTER (WHERE is_eligible AND retained_week_4) AS ret,
         count(*) FILTER (WHERE is_eligible AND is_activated AND used_core_feature) AS core
  FROM user_funnel
), k AS (
  SELECT 'Activation rate' AS metric_name, 1 AS display_order, act AS n, elig AS d, 'Eligible users' AS denominator_label,
         'Eligible users who completed onboarding within 7 days of signup' AS definition FROM c
  UNION ALL SELECT 'Conversion rate', 2, conv, elig, 'Eligible users',
         'Eligible users who started a paid subscription within 28 days of signup' FROM c
  UNION ALL SELECT 'Week-4 retention', 3, ret, elig, 'Eligible users',
         'Eligible users with any activity other than a cancellation on days 22 to 28' FROM c
  UNION ALL SELECT 'Core feature adoption', 4, core, act, 'Activated users',
         'Eligible activated users who used the core feature within 28 days of signup' FROM c
)
SELECT DATE '2026-01-31' AS as_of, metric_name, CAST(display_order AS INTEGER) AS display_order,
       CASE WHEN d = 0 THEN NULL
            ELSE CAST(CAST((20000 * n + d) // (2 * d) AS DECIMAL(18,0)) / 10000 AS DECIMAL(10,4)) END AS metric_value,
       CAST(d AS BIGINT) AS denominator
FROM k ORDER BY display_order
