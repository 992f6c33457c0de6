WITH rerun AS @bronze_month_rerun
SELECT * FROM (WITH exec_stats AS (SELECT * FROM rerun) SELECT * FROM @gold_build)
