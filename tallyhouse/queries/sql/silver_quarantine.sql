SELECT * FROM (
    SELECT *, concat_ws(',',
        CASE WHEN NOT regexp_full_match(coalesce(report_month, ''), '\d{4}-(0[1-9]|1[0-2])') THEN 'bad_month' END,
        CASE WHEN entity IS NULL OR entity = '' THEN 'no_entity' END,
        CASE WHEN user_name_clean IS NULL OR user_name_clean = '' THEN 'no_user' END,
        CASE WHEN user_exec_count IS NULL OR user_exec_count < 1 OR user_exec_count > nb_executions
             THEN 'bad_count' END,
        CASE WHEN least(avg_total_duration_sec, max_total_duration_sec, p95_total_duration_sec, avg_data_retrieval_sec,
                        avg_processing_sec, avg_rendering_sec, avg_row_count, avg_byte_count) < 0
             THEN 'negative_measure' END,
        CASE WHEN avg_total_duration_sec > max_total_duration_sec OR p95_total_duration_sec > max_total_duration_sec
             THEN 'above_max' END) AS reasons
    FROM @silver_build
)
WHERE reasons <> ''
