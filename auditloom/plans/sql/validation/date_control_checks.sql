WITH judged AS (
    SELECT
        record_id, batch_id,
        unnest(['recovery_test', 'exception_expiry', 'future_test']) AS check_name,
        unnest([
            CASE WHEN criticality = 'Critical' THEN CASE
                WHEN dr_test_completed IS DISTINCT FROM 'Yes' THEN 'not_completed'
                WHEN dr_test_date_dt IS NULL THEN 'no_date'
            END END,
            CASE WHEN policy_exception = 'Yes' THEN CASE
                WHEN exception_expiry_date_dt IS NULL THEN 'no_date'
                WHEN exception_expiry_date_dt < DATE '2026-08-03' THEN 'expired'
            END END,
            CASE WHEN dr_test_date_dt > DATE '2026-08-03' THEN 'future' END
        ]) AS reason,
        DATE '2026-08-03' - exception_expiry_date_dt AS days_over,
        dr_test_date_dt - DATE '2026-08-03' AS days_ahead
    FROM typed_records
    WHERE dayfirst
)
SELECT
    record_id, check_name, batch_id, reason,
    CASE reason WHEN 'expired' THEN days_over WHEN 'future' THEN days_ahead END::INT AS days_off
FROM judged
WHERE reason IS NOT NULL
