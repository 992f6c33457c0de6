SELECT source_month, source_lab, count(*) AS row_count FROM exec_stats GROUP BY source_month, source_lab
UNION ALL
SELECT source_month, NULL, count(*) FROM exec_stats GROUP BY source_month
