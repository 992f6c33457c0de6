WITH active AS (
         SELECT DISTINCT user_name_clean, report_month, month_no
         FROM @executed_rows
         WHERE NOT is_system_account AND user_name_clean IS NOT NULL
     ),
     members AS (
         SELECT user_name_clean, min(report_month) AS cohort_month, min(month_no) AS cohort_no,
                count(*) OVER (PARTITION BY min(month_no)) AS cohort_size
         FROM active
         GROUP BY user_name_clean
     )
SELECT cohort_month, month_no - cohort_no AS months_since, cohort_size, count(*) AS active_users,
       count(*) / cohort_size AS retention
FROM active JOIN members USING (user_name_clean)
GROUP BY cohort_month, months_since, cohort_size
