SELECT report_name, entity,
       round(avg((avg_duration_sec * 100)::HUGEINT)) / 100 AS avg_duration_sec,
       max(max_duration_sec) AS max_duration_sec,
       round(avg((p95_duration_sec * 100)::HUGEINT)) / 100 AS p95_duration_sec,
       round(avg((avg_data_retrieval_sec * 100)::HUGEINT)) / 100 AS avg_data_retrieval_sec,
       round(avg((avg_processing_sec * 100)::HUGEINT)) / 100 AS avg_processing_sec,
       round(avg((avg_rendering_sec * 100)::HUGEINT)) / 100 AS avg_rendering_sec,
       sum(total_executions)::BIGINT AS total_executions
FROM @gold_build
GROUP BY ALL
ORDER BY 5 DESC NULLS LAST, report_name NULLS FIRST, entity NULLS FIRST
