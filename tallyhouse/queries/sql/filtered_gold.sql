-- Every gold row once per saved filter setting that it passes.
SELECT filter_id, gold.*
FROM @gold_build gold JOIN dashboard_filters
  ON (coalesce(len(entities), 0) = 0 OR list_contains(entities, entity))
 AND (coalesce(len(report_names), 0) = 0 OR list_contains(report_names, report_name))
 AND (coalesce(len(user_names), 0) = 0 OR list_contains(user_names, user_name_clean))
