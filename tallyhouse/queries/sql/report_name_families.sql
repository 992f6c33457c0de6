WITH RECURSIVE spellings AS (
         SELECT report_name, count(*) AS row_count, regexp_replace(lower(report_name), '[ _]', '', 'g') AS plain
         FROM exec_stats
         WHERE report_name IS NOT NULL
         GROUP BY report_name
     ),
     shortened AS (
         SELECT report_name, cut, left(plain, cut - 1) || substr(plain, cut + 1) AS plain
         FROM (SELECT *, unnest(range(1, length(plain) + 1)) AS cut FROM spellings)
     ),
     links AS (
         SELECT a.report_name AS a, b.report_name AS b FROM spellings a JOIN spellings b USING (plain)
         UNION SELECT a.report_name, b.report_name FROM shortened a JOIN shortened b USING (plain, cut)
         UNION SELECT a.report_name, b.report_name FROM shortened a JOIN spellings b USING (plain)
         UNION SELECT a.report_name, b.report_name FROM spellings a JOIN shortened b USING (plain)
     ),
     reach(origin, other) AS (
         SELECT report_name, report_name FROM spellings
         UNION
         SELECT origin, b FROM reach JOIN links ON a = other
     )
SELECT own.report_name, own.row_count, first(other ORDER BY kin.row_count DESC, other) AS family_name,
       count(*) AS family_size
FROM reach JOIN spellings own ON own.report_name = origin JOIN spellings kin ON kin.report_name = other
GROUP BY own.report_name, own.row_count
