SELECT entity, report_name, sum(total_executions)::BIGINT AS total_executions,
       count(DISTINCT user_name_clean) AS unique_users
FROM @gold_build
GROUP BY ALL
