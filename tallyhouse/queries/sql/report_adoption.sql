WITH runs AS (
         SELECT DISTINCT report_name, entity, report_month
         FROM @executed_rows
         WHERE entity IS NOT NULL AND report_name IS NOT NULL
     ),
     firsts AS (SELECT report_name, entity, min(report_month) AS since FROM runs GROUP BY ALL),
     monthly AS (SELECT report_name, report_month, count(*) AS active_labs FROM runs GROUP BY ALL),
     reporting AS (SELECT report_month, count(DISTINCT entity) AS labs FROM runs GROUP BY ALL)
SELECT report_name, report_month, active_labs, count(*) FILTER (since = report_month) AS new_labs,
       count(*) FILTER (since <= report_month) AS labs_so_far, active_labs / labs AS adoption_share
FROM monthly JOIN firsts USING (report_name) JOIN reporting USING (report_month)
GROUP BY ALL
