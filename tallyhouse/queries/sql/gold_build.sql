-- Seconds are averaged as whole microseconds, so that a mean on a half is exactly on it.
SELECT entity, report_month, report_name, item_path, user_name_clean, user_name_raw, user_domain, is_system_account,
       sum(user_exec_count)::BIGINT AS total_executions,
       round(avg((avg_total_duration_sec * 1e6)::HUGEINT) / 1e4) / 100 + 0 AS avg_duration_sec,
       round(max((max_total_duration_sec * 1e6)::HUGEINT) / 1e4) / 100 + 0 AS max_duration_sec,
       round(avg((p95_total_duration_sec * 1e6)::HUGEINT) / 1e4) / 100 + 0 AS p95_duration_sec,
       round(avg((avg_data_retrieval_sec * 1e6)::HUGEINT) / 1e4) / 100 + 0 AS avg_data_retrieval_sec,
       round(avg((avg_processing_sec * 1e6)::HUGEINT) / 1e4) / 100 + 0 AS avg_processing_sec,
       round(avg((avg_rendering_sec * 1e6)::HUGEINT) / 1e4) / 100 + 0 AS avg_rendering_sec,
       round(avg(avg_row_count)) + 0 AS avg_row_count,
       round(avg(avg_byte_count)) + 0 AS avg_byte_count
FROM @silver_rows
GROUP BY ALL
