SELECT entity, report_month, count(*) AS row_count, sum(user_exec_count)::BIGINT AS total_executions,
       count(DISTINCT report_name) AS unique_reports,
       count(DISTINCT user_name_clean) FILTER (NOT is_system_account) AS active_users, month_no
FROM @silver_rows
GROUP BY ALL
