SELECT
    record_id, batch_id, application_key,
    count(*) OVER same_key AS copies,
    count(DISTINCT application_name) OVER same_key AS distinct_names
FROM typed_records
WHERE dayfirst AND application_key IS NOT NULL
WINDOW same_key AS (PARTITION BY batch_id, application_key)
QUALIFY copies > 1
