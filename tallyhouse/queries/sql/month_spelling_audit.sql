SELECT raw_month, report_month, month_no IS NOT NULL AS is_valid, count(*) AS row_count,
       count(DISTINCT entity) AS lab_count
FROM @silver_rows
GROUP BY ALL
