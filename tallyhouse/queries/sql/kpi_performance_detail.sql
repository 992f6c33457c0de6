SELECT entity, * EXCLUDE (entity),
       row_number() OVER (
           PARTITION BY entity ORDER BY p95_duration_sec DESC NULLS LAST, report_name NULLS FIRST
       )::INTEGER AS lab_rank
FROM @kpi_slowest_p95
QUALIFY lab_rank <= 10
