-- The cleaned rows, with what they were cleaned from and, if the month is valid, its number.
SELECT *,
       CASE WHEN regexp_full_match(report_month, '\d{4}-(0[1-9]|1[0-2])')
            THEN report_month[1:4]::INTEGER * 12 + report_month[6:7]::INTEGER END AS month_no
FROM (
    SELECT * EXCLUDE (spelt, mm),
           CASE WHEN regexp_full_match(spelt, '\d{4}-\d{2}(-\d{2}( \d{2}:\d{2}:\d{2})?)?') THEN spelt[1:7]
                WHEN mm IS NULL THEN raw_month
                WHEN regexp_full_match(spelt, '[A-Za-z]+[[:space:]]+\d{4}') THEN right(spelt, 4) || '-' || mm
                WHEN regexp_full_match(spelt, '[A-Za-z]+-\d{2}') THEN '20' || right(spelt, 2) || '-' || mm
                ELSE raw_month END AS report_month,
           if(contains(user_name_raw, '\'), split_part(user_name_raw, '\', 2), user_name_raw) AS user_name_clean,
           if(contains(user_name_raw, '\'), upper(split_part(user_name_raw, '\', 1)), 'UNKNOWN') AS user_domain,
           coalesce(starts_with(user_name_raw, 'nt service'), false) AS is_system_account
    FROM (
        SELECT * EXCLUDE (report_month),
               report_month AS raw_month,
               trim(report_month, ' ') AS spelt,
               strftime(try_strptime(regexp_extract(report_month, '[A-Za-z]+'), ['%B', '%b']), '%m') AS mm,
               lower(trim(user_name, ' ')) AS user_name_raw
        FROM exec_stats
    )
)
