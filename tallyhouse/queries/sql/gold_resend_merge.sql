WITH upserted AS @bronze_resend_upsert,
     old_gold AS @gold_build,
     new_gold AS (WITH exec_stats AS (SELECT * FROM upserted) SELECT * FROM @gold_build),
     differing AS (
         SELECT *, 'insert' AS side FROM (SELECT * FROM new_gold EXCEPT SELECT * FROM old_gold)
         UNION ALL
         SELECT *, 'delete' AS side FROM (SELECT * FROM old_gold EXCEPT SELECT * FROM new_gold)
     )
SELECT * EXCLUDE (side), if(count(*) OVER same_key = 2, 'update', side) AS change_type
FROM differing
WINDOW same_key AS (PARTITION BY entity, report_month, report_name, item_path, user_name_raw)
QUALIFY side = 'insert' OR count(*) OVER same_key = 1
