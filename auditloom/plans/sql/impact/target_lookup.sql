SELECT report_id, application_id, report_name, report_owner_team, report_status, last_generated_at
FROM report_catalog
WHERE application_id IN (
    SELECT application_key FROM rule_failures SEMI JOIN newest_run USING (run_id)
)
