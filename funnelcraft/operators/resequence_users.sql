WITH acc AS (
  SELECT user_id, signup_date FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY exported_at DESC) AS rn
    FROM app_users WHERE user_id IS NOT NULL) r WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY signup_date ASC NULLS LAST, user_id) AS BIGINT) AS new_id,
       user_id AS old_user_id, signup_date
FROM acc
