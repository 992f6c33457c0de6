SELECT user_name_clean, user_domain, entity, sum(total_executions)::BIGINT AS total_executions,
       count(DISTINCT report_name) AS reports_run
FROM @gold_build
WHERE NOT is_system_account
GROUP BY ALL
ORDER BY 4 DESC NULLS LAST, user_name_clean NULLS FIRST, user_domain, entity NULLS FIRST
LIMIT 10
