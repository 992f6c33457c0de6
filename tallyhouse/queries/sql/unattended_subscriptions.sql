SELECT entity, report_name, (sum(user_exec_count) FILTER (is_recent))::BIGINT AS system_executions,
       sum(user_exec_count * avg_total_duration_sec) FILTER (is_recent) AS system_seconds,
       max(report_month) FILTER (NOT is_system_account) AS last_human_month
FROM (
    SELECT *, month_no >= max(month_no) OVER () - 2 AS is_recent
    FROM @executed_rows
    WHERE entity IS NOT NULL AND report_name IS NOT NULL
)
GROUP BY entity, report_name
HAVING bool_or(is_recent AND is_system_account) AND NOT bool_or(is_recent AND NOT is_system_account)
