SELECT DISTINCT
    coalesce(nullif(batch_id, ''), (SELECT batch_id FROM newest_batch_run)) AS run_id,
    coalesce(nullif(batch_id, ''), (SELECT batch_id FROM newest_batch_run)) AS batch_id,
    TIMESTAMPTZ '2026-08-03 00:00:00+00' AS run_timestamp,
    DATE '2026-08-03' AS assessment_date,
    TRUE AS dayfirst
FROM decode_messages
WHERE topic = 'staging-loaded'
