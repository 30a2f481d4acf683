WITH acc AS (
  SELECT user_id, signup_date FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY exported_at DESC) AS rn FROM app_users
    WHERE user_id IS NOT NULL) r WHERE rn = 1
), staged AS (
  SELECT e.*, CASE
      WHEN e.event_id IS NULL OR e.user_id IS NULL OR e.event_timestamp IS NULL OR e.event_name IS NULL THEN 'null_field'
      WHEN e.event_name NOT IN ('signup', 'onboarding_started', 'onboarding_completed', 'core_feature_used',
                                'report_created', 'invite_sent', 'subscription_started', 'subscription_cancelled') THEN 'invalid_name'
      WHEN a.user_id IS NULL THEN 'orphan'
      WHEN CAST(e.event_timestamp AS DATE) NOT BETWEEN DATE '2025-09-01' AND DATE '2026-02-28' THEN 'outside_window'
      WHEN CAST(e.event_timestamp AS DATE) < a.signup_date THEN 'before_signup'
    END AS reason
  FROM app_events e LEFT JOIN acc a ON a.user_id = e.user_id
), counted AS (
  SELECT coalesce(reason, 'clean') AS reason, count(*) AS rows FROM staged WHERE reason IS NOT NULL GROUP BY 1
  UNION ALL SELECT 'clean', count(DISTINCT event_id) FROM staged WHERE reason IS NULL
  UNION ALL SELECT 'duplicate', count(*) - count(DISTINCT event_id) FROM staged WHERE reason IS NULL
)
SELECT reason, CAST(rows AS BIGINT) AS rows FROM counted WHERE rows > 0
