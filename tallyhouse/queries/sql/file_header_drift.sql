SELECT file_id,
       list_sort(list_filter(expected, lambda f: NOT list_contains(header, f))) AS missing_columns,
       list_sort(list_distinct(list_filter(filled_names, lambda f: NOT list_contains(expected, f)))) AS extra_columns,
       list_unique(filled_names) < len(filled_names) AS has_repeats,
       places <> list_sort(places) AS is_reordered
FROM (
    SELECT *, list_filter(header, lambda f: f <> '') AS filled_names,
           list_filter(list_transform(expected, lambda f: list_position(header, f)), lambda place: place > 0) AS places
    FROM @file_lines, (SELECT list(header_name ORDER BY usual_place) AS expected FROM @extract_columns)
    WHERE is_header AND ends_with(file_name, '.csv')
)
