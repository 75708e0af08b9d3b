SELECT
    batch_id AS run_id, batch_id, loaded_at AS run_timestamp,
    DATE '2026-08-03' AS assessment_date, TRUE AS dayfirst
FROM audit_records
ORDER BY loaded_at DESC, batch_id DESC
LIMIT 1
