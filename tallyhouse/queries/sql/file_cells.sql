-- One row per header name on each data line of the loaded files, with the field read as either kind of number.
SELECT * EXCLUDE (digits),
       CASE WHEN regexp_full_match(digits, '[+-]?\d+(\.0+)?')
            THEN try_cast(split_part(digits, '.', 1) AS BIGINT) END AS as_whole,
       CASE WHEN regexp_full_match(digits, '[+-]?\d+(\.\d+)?') THEN try_cast(digits AS DOUBLE) END AS as_decimal
FROM (
    SELECT file_id, line_no, source_lab, folder_name, header[place] AS header_name,
           nullif(fields[place], '') AS raw_value, trim(fields[place], ' ') AS digits
    FROM (
        SELECT l.*, source_lab, generate_subscripts(l.header, 1) AS place
        FROM @file_lines l JOIN @file_statuses USING (file_id)
        WHERE status = 'loaded' AND NOT is_header
    )
)
