SELECT * FROM @gold_build WHERE report_month = '2026-05'
