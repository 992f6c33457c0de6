SELECT file_id, folder_name, file_name, len(content) AS row_count,
       first(file_id) OVER (PARTITION BY content ORDER BY arrived_at, file_id) AS first_file_id,
       count(*) OVER (PARTITION BY content) AS copies
FROM (
    SELECT file_id, list(fields ORDER BY fields) AS content
    FROM (
        SELECT file_id, list((column_name, value) ORDER BY column_name) FILTER (value IS NOT NULL) AS fields
        FROM (
            SELECT *, CASE kind WHEN 'text' THEN raw_value WHEN 'whole' THEN as_whole::VARCHAR
                                WHEN 'decimal' THEN (as_decimal + 0)::VARCHAR END AS value
            FROM @file_cells JOIN @extract_columns USING (header_name)
        )
        GROUP BY file_id, line_no
    )
    GROUP BY file_id
) JOIN extract_files USING (file_id)
QUALIFY copies > 1
