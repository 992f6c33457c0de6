WITH loaded AS (SELECT * FROM @file_statuses WHERE status = 'loaded'),
     filled AS (SELECT header_name, count(raw_value) AS cells FROM @file_cells GROUP BY header_name)
SELECT header_name AS column_name, header_name IN (SELECT header_name FROM @extract_columns) AS is_expected,
       count(*) AS file_count, coalesce(cells, 0) AS filled_rows,
       (SELECT sum(row_count) FROM loaded)::BIGINT - coalesce(cells, 0) AS empty_rows
FROM (SELECT unnest(header) AS header_name FROM loaded) LEFT JOIN filled USING (header_name)
WHERE header_name <> ''
GROUP BY header_name, cells
