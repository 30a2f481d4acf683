SELECT user_id, signup_date, country, plan, device, company_size, acquisition_channel, exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY exported_at DESC) AS rn
      FROM app_users WHERE user_id IS NOT NULL) r
WHERE rn = 1
