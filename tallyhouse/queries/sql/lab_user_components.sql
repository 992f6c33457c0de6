WITH RECURSIVE silver AS (SELECT * FROM @silver_rows WHERE entity IS NOT NULL),
     logins AS (SELECT DISTINCT entity, user_name_clean FROM silver WHERE NOT is_system_account AND user_name_clean <> ''),
     links AS (SELECT DISTINCT a.entity AS a, b.entity AS b FROM logins a JOIN logins b USING (user_name_clean)),
     reach(entity, other) AS (
         SELECT DISTINCT entity, entity FROM silver
         UNION
         SELECT entity, b FROM reach JOIN links ON a = other
     )
SELECT entity, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY entity
