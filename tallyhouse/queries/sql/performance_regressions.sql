WITH monthly AS (
    SELECT entity, item_path, report_month, month_no, max(p95_total_duration_sec) AS p95_sec
    FROM @silver_rows
    WHERE p95_total_duration_sec > 0
    GROUP BY ALL
)
SELECT m.entity, m.item_path, m.report_month, m.p95_sec, quantile_disc(o.p95_sec, 0.5) AS baseline_sec,
       count(*)::INTEGER AS history_months, m.p95_sec / baseline_sec AS slowdown
FROM monthly m JOIN monthly o
  ON o.entity = m.entity AND o.item_path = m.item_path AND m.month_no - o.month_no BETWEEN 1 AND 6
GROUP BY m.entity, m.item_path, m.report_month, m.p95_sec
HAVING history_months >= 3 AND m.p95_sec > 2 * baseline_sec
