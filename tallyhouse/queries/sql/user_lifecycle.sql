WITH monthly AS (
    SELECT entity, report_month, month_no, list(DISTINCT user_name_clean) AS users
    FROM @executed_rows
    WHERE NOT is_system_account AND user_name_clean IS NOT NULL AND entity IS NOT NULL
    GROUP BY ALL
)
SELECT entity, report_month, len(users) AS active_users,
       len(users) - len(list_intersect(users, earlier)) AS new_users,
       len(list_intersect(users, previous)) AS retained_users,
       len(list_intersect(users, earlier)) - retained_users AS returned_users,
       len(list_filter(previous, lambda login: NOT list_contains(users, login))) AS lapsed_users
FROM (
    SELECT *,
           coalesce((SELECT flatten(list(users)) FROM monthly o
                     WHERE o.entity = m.entity AND o.month_no < m.month_no), []) AS earlier,
           coalesce((SELECT users FROM monthly o
                     WHERE o.entity = m.entity AND o.month_no = m.month_no - 1), []) AS previous
    FROM monthly m
)
