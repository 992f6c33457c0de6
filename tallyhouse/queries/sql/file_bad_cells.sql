SELECT file_id, line_no, column_name, raw_value
FROM @file_cells JOIN @extract_columns USING (header_name)
WHERE raw_value IS NOT NULL AND (kind = 'whole' AND as_whole IS NULL OR kind = 'decimal' AND as_decimal IS NULL)
