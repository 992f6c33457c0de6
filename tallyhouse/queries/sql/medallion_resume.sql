SELECT entity, max(bronze_rows) AS bronze_rows, max(bronze_rows) AS silver_rows, max(gold_rows) AS gold_rows,
       max(bronze_executions)::BIGINT AS bronze_executions, max(gold_executions)::BIGINT AS gold_executions
FROM (
    SELECT entity, count(*) AS bronze_rows, sum(user_exec_count) AS bronze_executions FROM exec_stats GROUP BY entity
    UNION ALL BY NAME
    SELECT entity, count(*) AS gold_rows, sum(total_executions) AS gold_executions FROM @gold_build GROUP BY entity
)
GROUP BY entity
