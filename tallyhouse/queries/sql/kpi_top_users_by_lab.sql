SELECT *, row_number() OVER (
              PARTITION BY entity ORDER BY total_executions DESC NULLS LAST, user_name_clean NULLS FIRST, user_domain
          )::INTEGER AS lab_rank
FROM (
    SELECT entity, user_name_clean, user_domain, sum(total_executions)::BIGINT AS total_executions
    FROM @gold_build
    WHERE NOT is_system_account
    GROUP BY ALL
)
QUALIFY lab_rank <= 10
