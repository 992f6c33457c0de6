SELECT 'bronze' AS layer, count(*) AS row_count, 17 AS column_count, sum(user_exec_count)::BIGINT AS total_executions
FROM exec_stats
UNION ALL SELECT 'silver', count(*), 19, sum(user_exec_count)::BIGINT FROM @silver_build
UNION ALL SELECT 'gold', count(*), 17, sum(total_executions)::BIGINT FROM @gold_build
