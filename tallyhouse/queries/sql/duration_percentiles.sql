SELECT entity, report_month, sum(user_exec_count)::BIGINT AS total_executions,
       min(avg_total_duration_sec) FILTER (100 * no_longer >= 50 * total) AS p50_sec,
       min(avg_total_duration_sec) FILTER (100 * no_longer >= 90 * total) AS p90_sec,
       min(avg_total_duration_sec) FILTER (100 * no_longer >= 99 * total) AS p99_sec
FROM (
    SELECT *, sum(user_exec_count) OVER (PARTITION BY entity, report_month ORDER BY avg_total_duration_sec) AS no_longer,
           sum(user_exec_count) OVER (PARTITION BY entity, report_month) AS total
    FROM @executed_rows
    WHERE NOT is_system_account AND entity IS NOT NULL AND avg_total_duration_sec IS NOT NULL
)
GROUP BY entity, report_month
