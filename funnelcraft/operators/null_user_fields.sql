SELECT 'null in required user column' AS check_name,
       CAST(count(*) FILTER (WHERE user_id IS NULL OR signup_date IS NULL OR country IS NULL OR plan IS NULL
                             OR device IS NULL OR company_size IS NULL OR acquisition_channel IS NULL) AS BIGINT) AS problems
FROM app_users
