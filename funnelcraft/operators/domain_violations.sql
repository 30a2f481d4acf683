WITH vals AS (
  SELECT 'app_users' AS table_name, 'plan' AS column_name, plan AS v,
         plan NOT IN ('Free', 'Pro') AS bad FROM app_users
  UNION ALL SELECT 'app_users', 'device', device, device NOT IN ('Desktop', 'Mobile', 'Tablet') FROM app_users
  UNION ALL SELECT 'app_users', 'company_size', company_size,
         company_size NOT IN ('1-10', '11-50', '51-200', '201+') FROM app_users
  UNION ALL SELECT 'app_users', 'acquisition_channel', acquisition_channel,
         acquisition_channel NOT IN ('Organic', 'Paid Search', 'Social', 'Referral', 'Email') FROM app_users
  UNION ALL SELECT 'app_events', 'event_name', event_name,
         event_name NOT IN ('signup', 'onboarding_started', 'onboarding_completed', 'core_feature_used',
                            'report_created', 'invite_sent', 'subscription_started', 'subscription_cancelled')
         FROM app_events
)
SELECT table_name, column_name, CAST(count(*) FILTER (WHERE v IS NOT NULL AND bad) AS BIGINT) AS problems,
       CAST(count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND bad) AS BIGINT) AS distinct_bad_values
FROM vals GROUP BY 1, 2
