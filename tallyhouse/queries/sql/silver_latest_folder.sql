SELECT DISTINCT entity, report_month, report_name, item_path, user_name_raw, user_name_clean, user_domain,
       is_system_account, user_exec_count, nb_executions, avg_total_duration_sec, max_total_duration_sec,
       p95_total_duration_sec, avg_data_retrieval_sec, avg_processing_sec, avg_rendering_sec, avg_row_count,
       avg_byte_count, source_lab, source_month
FROM @silver_rows LEFT JOIN month_folders ON folder_name = source_month
QUALIFY entity IS NULL OR month_no IS NULL
     OR rank() OVER (PARTITION BY entity, report_month ORDER BY period_start DESC NULLS LAST, source_month DESC) = 1
