WITH batches AS (
    SELECT
        batch_id,
        count(*) AS drifted_records,
        (SELECT count(*) FROM audit_records WHERE batch_id = drift.batch_id) AS total_records,
        list_sort(list_distinct(list(application_id)))[:10] AS sample_keys
    FROM target_drift AS drift
    GROUP BY batch_id
)
SELECT
    batch_id, mapping_name, drifted_records, total_records, sample_keys,
    (total_records - drifted_records) / total_records AS confidence,
    confidence >= 0.5 AS propose
FROM batches, impact_mappings
WHERE target_table = 'report_catalog' AND join_key = 'application_id'
