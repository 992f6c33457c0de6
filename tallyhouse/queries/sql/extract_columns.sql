-- The extract's fields in their usual order: place, header in lower case, table column and type.
SELECT * FROM (VALUES
    (1, 'entity', 'entity', 'text'),
    (2, 'month', 'report_month', 'text'),
    (3, 'itempath', 'item_path', 'text'),
    (4, 'reportname', 'report_name', 'text'),
    (5, 'username', 'user_name', 'text'),
    (6, 'userexeccount', 'user_exec_count', 'whole'),
    (7, 'nbexecutions', 'nb_executions', 'whole'),
    (8, 'avg_totalduration_sec', 'avg_total_duration_sec', 'decimal'),
    (9, 'max_totalduration_sec', 'max_total_duration_sec', 'decimal'),
    (10, 'p95_totalduration_sec', 'p95_total_duration_sec', 'decimal'),
    (11, 'avg_dataretrieval_sec', 'avg_data_retrieval_sec', 'decimal'),
    (12, 'avg_processing_sec', 'avg_processing_sec', 'decimal'),
    (13, 'avg_rendering_sec', 'avg_rendering_sec', 'decimal'),
    (14, 'avg_rowcount', 'avg_row_count', 'whole'),
    (15, 'avg_bytecount', 'avg_byte_count', 'whole')
) AS fields(usual_place, header_name, column_name, kind)
