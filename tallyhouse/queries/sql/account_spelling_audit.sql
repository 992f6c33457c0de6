SELECT user_name, user_name_raw, user_domain, user_name_clean, is_system_account, count(*) AS row_count,
       count(DISTINCT entity) AS lab_count
FROM @silver_rows
GROUP BY ALL
