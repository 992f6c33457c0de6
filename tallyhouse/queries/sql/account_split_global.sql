SELECT is_system_account, sum(total_executions)::BIGINT AS total_executions FROM @gold_build GROUP BY ALL ORDER BY 1
