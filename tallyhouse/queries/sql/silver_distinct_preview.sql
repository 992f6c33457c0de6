SELECT DISTINCT * FROM @silver_build ORDER BY ALL NULLS FIRST LIMIT 25
