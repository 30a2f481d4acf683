WITH c AS (
  SELECT 1 AS k, 'duplicate_user_id' AS check_name, count(*) - count(DISTINCT user_id) AS problems FROM app_users
  UNION ALL SELECT 2, 'duplicate_event_id', count(*) - count(DISTINCT event_id) FROM app_events
  UNION ALL SELECT 3, 'null_user_field', count(*) FILTER (WHERE user_id IS NULL OR signup_date IS NULL OR country IS NULL
      OR plan IS NULL OR device IS NULL OR company_size IS NULL OR acquisition_channel IS NULL) FROM app_users
  UNION ALL SELECT 4, 'null_event_field', count(*) FILTER (WHERE event_id IS NULL OR user_id IS NULL
      OR event_timestamp IS NULL OR event_name IS NULL) FROM app_events
  UNION ALL SELECT 5, 'orphan_event', count(*) FROM app_events e
      WHERE e.user_id IS NULL OR e.user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)
  UNION ALL SELECT 6, 'invalid_plan', count(*) FILTER (WHERE plan NOT IN ('Free', 'Pro')) FROM app_users
  UNION ALL SELECT 7, 'invalid_device', count(*) FILTER (WHERE device NOT IN ('Desktop', 'Mobile', 'Tablet')) FROM app_users
  UNION ALL SELECT 8, 'invalid_company_size',
      count(*) FILTER (WHERE company_size NOT IN ('1-10', '11-50', '51-200', '201+')) FROM app_users
  UNION ALL SELECT 9, 'invalid_channel',
      count(*) FILTER (WHERE acquisition_channel NOT IN ('Organic', 'Paid Search', 'Social', 'Referral', 'Email')) FROM app_users
  UNION ALL SELECT 10, 'invalid_event_name', count(*) FILTER (WHERE event_name NOT IN ('signup', 'onboarding_started',
      'onboarding_completed', 'core_feature_used', 'report_created', 'invite_sent', 'subscription_started',
      'subscription_cancelled')) FROM app_events
)
SELECT check_name, CAST(problems AS BIGINT) AS problems, (SELECT max(problems) FROM c) = 0 AS loaded
FROM c ORDER BY k
