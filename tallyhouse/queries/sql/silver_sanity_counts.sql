WITH silver AS @silver_build
SELECT 'entity_account' AS breakdown, entity, is_system_account, count(*) AS row_count
FROM silver GROUP BY entity, is_system_account
UNION ALL SELECT 'entity', entity, NULL, count(*) FROM silver GROUP BY entity
UNION ALL SELECT 'account', NULL, is_system_account, count(*) FROM silver GROUP BY is_system_account
