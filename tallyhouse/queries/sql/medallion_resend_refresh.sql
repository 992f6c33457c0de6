WITH upserted AS @bronze_resend_upsert
SELECT * FROM (WITH exec_stats AS (SELECT * FROM upserted) SELECT * FROM @gold_build)
