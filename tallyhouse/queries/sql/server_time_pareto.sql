SELECT entity, report_name, seconds::DOUBLE AS total_seconds, row_number() OVER ranking AS time_rank,
       seconds::DOUBLE / sum(seconds) OVER () AS time_share,
       (sum(seconds) OVER ranking)::DOUBLE / sum(seconds) OVER () AS cumulative_share,
       5 * (sum(seconds) OVER ranking - seconds) < 4 * sum(seconds) OVER () AS is_major
FROM (
    SELECT entity, report_name, sum(user_exec_count * avg_total_duration_sec::DECIMAL(28, 9)) AS seconds
    FROM exec_stats
    WHERE entity IS NOT NULL AND report_name IS NOT NULL AND user_exec_count > 0 AND avg_total_duration_sec > 0
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY seconds DESC, entity, report_name)
