SELECT user_domain, count(*) AS row_count, count(DISTINCT user_name_clean) AS user_count,
       count(DISTINCT entity) AS lab_count, sum(user_exec_count)::BIGINT AS total_executions
FROM @silver_rows
GROUP BY user_domain
