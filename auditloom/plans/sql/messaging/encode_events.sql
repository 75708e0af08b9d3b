SELECT
    'staging-loaded' AS topic, batch_id AS subject_id, batch_id, source_file,
    records_loaded AS row_count
FROM dataset_list
UNION ALL BY NAME
SELECT 'validation-complete' AS topic, run_id AS subject_id, batch_id, confidence_score AS dq_score
FROM confidence_trend
