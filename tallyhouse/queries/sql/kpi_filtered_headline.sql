SELECT filter_id, sum(total_executions)::BIGINT AS total_executions,
       count(DISTINCT report_name) AS total_unique_reports,
       count(DISTINCT user_name_clean) FILTER (NOT is_system_account) AS total_active_users,
       count(DISTINCT entity) AS total_labs
FROM dashboard_filters LEFT JOIN @filtered_gold USING (filter_id)
GROUP BY filter_id
