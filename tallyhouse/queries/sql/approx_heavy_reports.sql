SELECT report_month, report_name, sum(user_exec_count)::BIGINT AS estimated_executions,
       (sum(sum(user_exec_count)) OVER (PARTITION BY report_month))::BIGINT AS month_executions
FROM @executed_rows
WHERE report_name IS NOT NULL
GROUP BY report_month, report_name
QUALIFY estimated_executions * 100 >= month_executions
