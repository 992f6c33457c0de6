-- Every line that isn't blank, split into fields, with its file's header.
SELECT * EXCLUDE (quoted),
       list_transform(quoted, lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields,
       list_transform(
           first(fields) OVER (PARTITION BY file_id ORDER BY line_no),
           lambda f: lower(regexp_replace(f, '^[[:space:]\pZ]+|[[:space:]\pZ]+$', '', 'g'))
       ) AS header
FROM (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           regexp_extract_all(
               ',' || if(is_header, replace(line, chr(65279), ''), line), ',("(?:[^"]|"")*"|[^,]*)', 1
           ) AS quoted
    FROM (
        SELECT file_id, folder_name, file_name, regexp_replace(unnest(lines), '\r$', '') AS line,
               generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, string_split(file_text, chr(10)) AS lines FROM extract_files)
    )
    WHERE regexp_matches(line, '[^[:space:]]')
)
