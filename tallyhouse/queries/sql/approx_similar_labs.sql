WITH uses AS (
    SELECT entity, report_name, count(*) OVER (PARTITION BY entity) AS reports
    FROM (SELECT DISTINCT entity, report_name FROM exec_stats WHERE entity IS NOT NULL AND report_name IS NOT NULL)
    QUALIFY reports >= 10
)
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS shared_reports,
       count(*) / (a.reports + b.reports - count(*)) AS jaccard
FROM uses a JOIN uses b ON a.report_name = b.report_name AND a.entity < b.entity
GROUP BY a.entity, b.entity, a.reports, b.reports
HAVING jaccard >= 0.5
