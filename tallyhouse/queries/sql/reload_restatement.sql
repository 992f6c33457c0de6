WITH rerun AS @bronze_month_rerun,
     b AS @lab_month_figures,
     a AS (WITH exec_stats AS (SELECT * FROM rerun) SELECT * FROM @lab_month_figures)
SELECT * FROM (
    SELECT coalesce(b.entity, a.entity) AS entity, coalesce(b.report_month, a.report_month) AS report_month,
           CASE WHEN b.row_count IS NULL THEN 'added' WHEN a.row_count IS NULL THEN 'removed'
                ELSE 'restated' END AS change_type,
           coalesce(b.row_count, 0) AS rows_before, coalesce(a.row_count, 0) AS rows_after,
           coalesce(b.total_executions, 0) AS executions_before, coalesce(a.total_executions, 0) AS executions_after,
           coalesce(b.active_users, 0) AS users_before, coalesce(a.active_users, 0) AS users_after
    FROM b FULL JOIN a ON b.entity IS NOT DISTINCT FROM a.entity AND b.report_month IS NOT DISTINCT FROM a.report_month
)
WHERE (rows_before, executions_before, users_before) <> (rows_after, executions_after, users_after)
