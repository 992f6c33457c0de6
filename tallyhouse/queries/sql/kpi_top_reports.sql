SELECT report_name, entity, sum(total_executions)::BIGINT AS total_executions,
       count(DISTINCT user_name_clean) AS unique_users,
       round(avg((avg_duration_sec * 100)::HUGEINT)) / 100 AS avg_duration_sec
FROM @gold_build
GROUP BY ALL
ORDER BY 3 DESC NULLS LAST, report_name NULLS FIRST, entity NULLS FIRST
LIMIT 10
