SELECT
    record_id, privileged_access_count, open_high_vulnerabilities, last_control_test_date_dt,
    evidence_submission_date_dt, access_review_date_dt, dr_test_date_dt, exception_expiry_date_dt
FROM typed_records
WHERE dayfirst
