SELECT record_id, batch_id, application_id
FROM audit_records
ANTI JOIN report_catalog USING (application_id)
