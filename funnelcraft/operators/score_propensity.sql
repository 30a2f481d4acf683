WITH acc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY exported_at DESC) AS rn
    FROM app_users WHERE user_id IS NOT NULL) r WHERE rn = 1
), attrs AS (
  SELECT user_id, 'signup_date' AS dimension, CAST(signup_date AS VARCHAR) AS value FROM acc
  UNION ALL SELECT user_id, 'country', country FROM acc
  UNION ALL SELECT user_id, 'plan', plan FROM acc
  UNION ALL SELECT user_id, 'device', device FROM acc
  UNION ALL SELECT user_id, 'company_size', company_size FROM acc
  UNION ALL SELECT user_id, 'acquisition_channel', acquisition_channel FROM acc
), f AS (SELECT DISTINCT dimension, value, factor FROM segment_factors WHERE outcome = 'conversion')
SELECT a.user_id, 'conversion' AS outcome,
       least(0.98, greatest(0.02, 0.2 * product(coalesce(f.factor, 1.0)))) AS propensity
FROM attrs a LEFT JOIN f ON f.dimension = a.dimension AND f.value = a.value
GROUP BY a.user_id
