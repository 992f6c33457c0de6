SELECT dataset, count(is_stored) AS row_count, sum(total_executions)::BIGINT AS total_executions
FROM (
    SELECT unnest(['kpi_headline', 'kpi_executions_by_lab', 'kpi_top_reports', 'kpi_top_users', 'kpi_top_users_by_lab',
                   'kpi_slowest_p95', 'kpi_performance_detail', 'kpi_heaviest', 'kpi_volume_top10', 'kpi_account_split',
                   'kpi_avg_duration', 'kpi_execution_detail', 'kpi_reports_by_lab']) AS dataset
) LEFT JOIN (
    SELECT 'kpi_headline' AS dataset, true AS is_stored, total_executions FROM @kpi_headline
    UNION ALL SELECT 'kpi_executions_by_lab', true, total_executions FROM @kpi_executions_by_lab
    UNION ALL SELECT 'kpi_top_reports', true, total_executions FROM @kpi_top_reports
    UNION ALL SELECT 'kpi_top_users', true, total_executions FROM @kpi_top_users
    UNION ALL SELECT 'kpi_top_users_by_lab', true, total_executions FROM @kpi_top_users_by_lab
    UNION ALL SELECT 'kpi_slowest_p95', true, total_executions FROM @kpi_slowest_p95
    UNION ALL SELECT 'kpi_performance_detail', true, total_executions FROM @kpi_performance_detail
    UNION ALL SELECT 'kpi_heaviest', true, total_executions FROM @kpi_heaviest
    UNION ALL SELECT 'kpi_volume_top10', true, total_executions FROM @kpi_volume_top10
    UNION ALL SELECT 'kpi_account_split', true, total_executions FROM @kpi_account_split
    UNION ALL SELECT 'kpi_avg_duration', true, NULL FROM @kpi_avg_duration
    UNION ALL SELECT 'kpi_execution_detail', true, total_executions FROM @kpi_execution_detail
    UNION ALL SELECT 'kpi_reports_by_lab', true, total_executions FROM @kpi_reports_by_lab
) USING (dataset)
GROUP BY dataset
