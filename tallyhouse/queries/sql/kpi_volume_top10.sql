WITH volumes AS (
         SELECT report_name, entity, user_name_clean, round(avg(avg_row_count::HUGEINT)) AS avg_row_count,
                round(avg(avg_byte_count::HUGEINT)) AS avg_byte_count, sum(total_executions)::BIGINT AS total_executions
         FROM @gold_build
         WHERE report_name IS NOT NULL
         GROUP BY ALL
     ),
     weights AS (SELECT report_name, coalesce(avg(avg_byte_count), '-inf'::DOUBLE) AS weight FROM volumes GROUP BY ALL)
SELECT volumes.*, 1 + heavier::INTEGER AS global_rank
FROM volumes JOIN (
    SELECT report_name, (SELECT count(*) FROM weights other WHERE other.weight > own.weight) AS heavier FROM weights own
) USING (report_name)
WHERE heavier < 10
ORDER BY global_rank, avg_byte_count DESC NULLS LAST, report_name, entity NULLS FIRST, user_name_clean NULLS FIRST
