SELECT report_name, component, round(avg((seconds * 100)::HUGEINT)) / 100 AS avg_sec
FROM (
    SELECT report_name, unnest(['retrieval', 'processing', 'rendering']) AS component,
           unnest([avg_data_retrieval_sec, avg_processing_sec, avg_rendering_sec]) AS seconds
    FROM @gold_build
)
GROUP BY ALL
