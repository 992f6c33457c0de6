SELECT file_id, folder_name, file_name, header, row_count,
       upper(trim(split_part(replace(file_name, '.csv', ''), '-', -1), ' ')) AS source_lab,
       CASE WHEN folder_name NOT IN (SELECT folder_name FROM month_folders) THEN 'unlisted_folder'
            WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
            WHEN file_text IS NULL THEN 'unreadable'
            WHEN list_has_any(header, (SELECT list(header_name) FROM @extract_columns))
                 AND list_unique(filled_names) = len(filled_names) THEN 'loaded'
            ELSE 'bad_header' END AS status
FROM extract_files LEFT JOIN (
    SELECT file_id, header, list_filter(header, lambda f: f <> '') AS filled_names, count(*) - 1 AS row_count
    FROM @file_lines
    GROUP BY file_id, header
) USING (file_id)
