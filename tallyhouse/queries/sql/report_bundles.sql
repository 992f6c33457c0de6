WITH everyone AS @report_audiences,
     baskets AS (SELECT count(DISTINCT login) AS basket_count FROM everyone),
     uses AS (SELECT everyone.* FROM everyone, baskets QUALIFY 200 * count(*) OVER (PARTITION BY report) >= basket_count),
     twos AS (SELECT login, [a.report, b.report] AS reports FROM uses a JOIN uses b USING (login) WHERE a.report < b.report),
     threes AS (SELECT login, reports || [report] AS reports FROM twos JOIN uses USING (login) WHERE report > twos.reports[2]),
     fours AS (SELECT login, reports || [report] AS reports FROM threes JOIN uses USING (login) WHERE report > threes.reports[3])
SELECT reports, len(reports)::INTEGER AS bundle_size, count(*) AS user_count, count(*) / basket_count AS support
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours), baskets
GROUP BY reports, basket_count
HAVING count(*) >= 3 AND 200 * count(*) >= basket_count
