WITH uses AS (SELECT *, count(*) OVER (PARTITION BY report) AS users FROM @report_audiences)
SELECT a.report AS report_a, b.report AS report_b, count(*) AS shared_users, a.users AS users_a, b.users AS users_b,
       count(*) / (a.users + b.users - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT login) FROM uses) / (a.users * b.users) AS lift
FROM uses a JOIN uses b ON a.login = b.login AND a.report < b.report
GROUP BY a.report, b.report, a.users, b.users
HAVING count(*) >= 3
