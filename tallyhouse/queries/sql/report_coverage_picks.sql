WITH RECURSIVE uses AS @report_audiences,
     picks(chosen, new_users, covered_users) AS (
         SELECT []::VARCHAR[], 0::BIGINT, 0::BIGINT
         UNION ALL
         SELECT * FROM (
             SELECT chosen || [report], count(*), covered_users + count(*)
             FROM picks, uses
             WHERE len(chosen) < 10
               AND login NOT IN (SELECT login FROM uses reached WHERE list_contains(chosen, reached.report))
             GROUP BY chosen, covered_users, report
             ORDER BY count(*) DESC, report
             LIMIT 1
         )
     )
SELECT len(chosen)::INTEGER AS pick_no, chosen[-1] AS report_name, new_users, covered_users,
       covered_users / (SELECT count(DISTINCT login) FROM uses) AS coverage
FROM picks
WHERE len(chosen) > 0
