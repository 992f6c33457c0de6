SELECT source_lab, s.entity,
       CASE WHEN r.entity IS NULL THEN 'unknown_entity' WHEN source_lab = s.entity THEN 'same'
            WHEN source_lab = file_label THEN 'alias' ELSE 'mismatch' END AS verdict,
       count(*) AS row_count, count(DISTINCT source_month) AS folder_count
FROM exec_stats s LEFT JOIN lab_roster r ON r.entity = s.entity
GROUP BY ALL
