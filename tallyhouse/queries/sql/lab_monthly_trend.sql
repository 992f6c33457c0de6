WITH monthly AS (SELECT * REPLACE (coalesce(total_executions, 0) AS total_executions) FROM @lab_month_figures)
SELECT m.entity, m.report_month, m.total_executions, m.unique_reports, m.active_users,
       max(o.total_executions) FILTER (o.month_no = m.month_no - 1) AS previous_executions,
       (m.total_executions - previous_executions) / nullif(previous_executions, 0) AS change_ratio,
       (sum(o.total_executions) FILTER (o.month_no >= m.month_no - 2))::BIGINT AS executions_3m,
       (sum(o.total_executions) FILTER (o.report_month[1:4] = m.report_month[1:4]))::BIGINT AS executions_ytd
FROM monthly m JOIN monthly o ON o.entity = m.entity AND o.month_no <= m.month_no
GROUP BY m.entity, m.report_month, m.total_executions, m.unique_reports, m.active_users
