SELECT entity, sum(total_executions)::BIGINT AS total_executions, count(DISTINCT report_name) AS unique_reports,
       count(DISTINCT user_name_clean) FILTER (NOT is_system_account) AS active_users
FROM @gold_build
GROUP BY entity
ORDER BY 2 DESC NULLS LAST, entity NULLS FIRST
