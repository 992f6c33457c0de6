SELECT entity, report_name, avg_duration_sec, count(*) OVER peers AS peer_labs,
       median(avg_duration_sec) OVER peers AS peer_median_sec, avg_duration_sec / peer_median_sec AS ratio_to_median,
       rank() OVER (PARTITION BY report_name ORDER BY avg_duration_sec) - 1 AS faster_labs
FROM @kpi_slowest_p95
WHERE entity IS NOT NULL AND report_name IS NOT NULL AND avg_duration_sec > 0
WINDOW peers AS (PARTITION BY report_name)
QUALIFY peer_labs >= 3
