SELECT entity, '/' || array_to_string(segments[1:depth], '/') AS folder_path, depth::INTEGER AS depth,
       coalesce(sum(user_exec_count), 0)::BIGINT AS total_executions,
       coalesce(sum(user_exec_count) FILTER (is_system_account), 0)::BIGINT AS system_executions,
       count(DISTINCT item_path) AS path_count,
       count(DISTINCT user_name_clean) FILTER (NOT is_system_account) AS active_users
FROM (
    SELECT *, unnest(range(1, len(segments))) AS depth
    FROM (SELECT *, regexp_extract_all(item_path, '[^/]+') AS segments FROM @silver_rows)
)
GROUP BY ALL
