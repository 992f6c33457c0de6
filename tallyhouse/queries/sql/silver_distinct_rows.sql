SELECT *, count(*) AS copies FROM @silver_build GROUP BY ALL
