SELECT entity, report_month, item_path, count(*) AS row_count, sum(user_exec_count)::BIGINT AS user_executions,
       max(nb_executions) AS stated_executions, user_executions - stated_executions AS difference,
       CASE WHEN difference IS NULL THEN 'unknown' WHEN count(DISTINCT nb_executions) > 1 THEN 'conflict'
            WHEN difference = 0 THEN 'ok' WHEN difference > 0 THEN 'over' ELSE 'under' END AS status
FROM @silver_rows
GROUP BY entity, report_month, item_path
