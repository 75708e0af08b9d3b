SELECT
    run_id, rule_id, record_id, batch_id, run_timestamp, application_id, application_name,
    privileged_access_count, dr_test_date_dt, source_file
FROM rule_failures
