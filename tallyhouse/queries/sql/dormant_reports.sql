SELECT entity, item_path, max(report_month) AS last_month,
       max(max(month_no)) OVER (PARTITION BY entity) - max(month_no) AS idle_months,
       count(DISTINCT report_month) AS active_months, sum(user_exec_count)::BIGINT AS total_executions
FROM @executed_rows
WHERE entity IS NOT NULL AND item_path IS NOT NULL
GROUP BY entity, item_path
QUALIFY idle_months >= 3
