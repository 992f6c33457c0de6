SELECT * EXCLUDE (delivery_id, line_no, delivered_at)
FROM (SELECT DISTINCT * FROM exec_resends)
QUALIFY rank() OVER (PARTITION BY source_month, source_lab ORDER BY delivered_at DESC, delivery_id DESC) = 1
UNION ALL
SELECT * FROM exec_stats ANTI JOIN exec_resends USING (source_month, source_lab)
