SELECT folder_name, file_name, source_lab, status, if(status = 'loaded', row_count, NULL) AS row_count,
       if(status = 'loaded', len(header), NULL)::INTEGER AS column_count
FROM @file_statuses
UNION ALL BY NAME
SELECT folder_name, 'missing_folder' AS status FROM month_folders ANTI JOIN extract_files USING (folder_name)
