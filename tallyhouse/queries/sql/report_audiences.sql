SELECT DISTINCT report_name AS report, user_name_clean AS login
FROM @silver_rows
WHERE report_name IS NOT NULL AND user_name_clean IS NOT NULL AND NOT is_system_account
