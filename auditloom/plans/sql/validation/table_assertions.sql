SELECT
    batch_id,
    count(application_id) = count(DISTINCT trim(application_id, {{ white_space }})) AS is_unique,
    batch_id NOT IN (SELECT batch_id FROM invalid_flag_values) AS all_yes_no,
    batch_id NOT IN (SELECT batch_id FROM date_control_checks WHERE check_name = 'recovery_test')
        AS dr_test_valid,
    batch_id NOT IN (SELECT batch_id FROM date_control_checks WHERE check_name = 'exception_expiry')
        AS exception_expiry_valid
FROM audit_records
GROUP BY batch_id
