SELECT grouping(entity) = 0 AS by_entity, grouping(report_name) = 0 AS by_report,
       grouping(user_name_clean) = 0 AS by_user, entity, report_name, user_name_clean,
       sum(total_executions)::BIGINT AS total_executions, max(max_duration_sec) AS max_duration_sec,
       count(DISTINCT report_month) FILTER (regexp_full_match(report_month, '\d{4}-(0[1-9]|1[0-2])')) AS active_months
FROM @gold_build
GROUP BY CUBE (entity, report_name, user_name_clean)
HAVING count(*) > 0
