SELECT * FROM exec_reload
UNION ALL
SELECT * FROM exec_stats WHERE source_month NOT IN (SELECT source_month FROM exec_reload)
