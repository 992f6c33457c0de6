WITH humans AS (SELECT * FROM @silver_rows WHERE NOT is_system_account AND user_name_clean IS NOT NULL),
     homes AS (
         SELECT user_name_clean, entity AS home_entity
         FROM humans
         WHERE entity IS NOT NULL
         GROUP BY user_name_clean, entity
         QUALIFY row_number() OVER (
             PARTITION BY user_name_clean ORDER BY sum(coalesce(user_exec_count, 0)) DESC, entity) = 1
     )
SELECT user_name_clean, list_sort(list(DISTINCT user_domain)) AS domains, count(DISTINCT entity) AS lab_count,
       count(DISTINCT report_name) AS report_count, sum(coalesce(user_exec_count, 0))::BIGINT AS total_executions,
       home_entity, min(report_month) FILTER (month_no IS NOT NULL) AS first_month,
       max(report_month) FILTER (month_no IS NOT NULL) AS last_month
FROM humans LEFT JOIN homes USING (user_name_clean)
GROUP BY user_name_clean, home_entity
