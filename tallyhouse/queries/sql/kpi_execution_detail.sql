SELECT row_number() OVER (ORDER BY entity NULLS FIRST, report_month NULLS FIRST, report_name NULLS FIRST,
                                   user_name_clean NULLS FIRST, item_path NULLS FIRST, user_name_raw NULLS FIRST
       ) AS row_no, *
FROM @gold_build
ORDER BY row_no
