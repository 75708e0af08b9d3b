SELECT
    application_key AS application_id, record_id, batch_id, loaded_at,
    min(loaded_at) OVER (PARTITION BY application_key) AS first_loaded_at,
    application_name, business_owner, criticality, app_status
FROM typed_records
WHERE dayfirst AND application_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY application_key ORDER BY loaded_at DESC, record_id DESC) = 1
