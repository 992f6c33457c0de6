SELECT * FROM @silver_rows WHERE month_no IS NOT NULL AND user_exec_count > 0
