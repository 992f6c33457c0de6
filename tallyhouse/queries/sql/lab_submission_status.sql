WITH owed AS (
         SELECT DISTINCT entity, date_trunc('month', period_start) AS due, strftime(period_start, '%Y-%m') AS report_month
         FROM lab_roster JOIN month_folders
           ON reporting_since IS NULL OR date_diff('month', reporting_since, period_start) >= 0
     ),
     delivered AS (
         SELECT entity, report_month, min(period_start) AS earliest, count(DISTINCT source_month) AS folders
         FROM @silver_rows JOIN month_folders ON folder_name = source_month
         GROUP BY ALL
     )
SELECT entity, report_month,
       CASE WHEN folders IS NULL THEN 'missing' WHEN date_diff('month', due, earliest) > 0 THEN 'late'
            ELSE 'on_time' END AS status,
       CASE WHEN folders > 0 THEN greatest(date_diff('month', due, earliest), 0)::INTEGER END AS months_late,
       coalesce(folders, 0) AS folder_count
FROM owed LEFT JOIN delivered USING (entity, report_month)
