SELECT report_name, entity, round(avg(avg_row_count::HUGEINT)) AS avg_row_count,
       round(avg(avg_byte_count::HUGEINT)) AS avg_byte_count, sum(total_executions)::BIGINT AS total_executions
FROM @gold_build
GROUP BY ALL
ORDER BY 4 DESC NULLS LAST, report_name NULLS FIRST, entity NULLS FIRST
