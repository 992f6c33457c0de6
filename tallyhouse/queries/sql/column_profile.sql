WITH texts AS (
         SELECT source_month, column_name, cell
         FROM exec_stats UNPIVOT INCLUDE NULLS (
             cell FOR column_name IN (entity, report_month, item_path, report_name, user_name))
     ),
     counts AS (
         SELECT source_month, column_name, cell
         FROM exec_stats UNPIVOT INCLUDE NULLS (
             cell FOR column_name IN (user_exec_count, nb_executions, avg_row_count, avg_byte_count))
     ),
     durations AS (
         SELECT source_month, column_name, cell
         FROM exec_stats UNPIVOT INCLUDE NULLS (
             cell FOR column_name IN (avg_total_duration_sec, max_total_duration_sec, p95_total_duration_sec,
                                      avg_data_retrieval_sec, avg_processing_sec, avg_rendering_sec))
     )
SELECT source_month, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, min(length(cell))::DOUBLE AS min_value,
       max(length(cell))::DOUBLE AS max_value
FROM texts GROUP BY ALL
UNION ALL
SELECT source_month, column_name, count(*), count(*) - count(cell), count(DISTINCT cell), min(cell), max(cell)
FROM counts GROUP BY ALL
UNION ALL
SELECT source_month, column_name, count(*), count(*) - count(cell), count(DISTINCT cell), min(cell), max(cell)
FROM durations GROUP BY ALL
