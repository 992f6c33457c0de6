SELECT *, row_number() OVER (
              PARTITION BY filter_id
              ORDER BY total_executions DESC NULLS LAST, report_name NULLS FIRST, entity NULLS FIRST
          )::INTEGER AS report_rank
FROM (
    SELECT filter_id, report_name, entity, sum(total_executions)::BIGINT AS total_executions,
           count(DISTINCT user_name_clean) AS unique_users,
           round(avg((avg_duration_sec * 100)::HUGEINT)) / 100 AS avg_duration_sec
    FROM @filtered_gold
    GROUP BY ALL
)
QUALIFY report_rank <= 10
