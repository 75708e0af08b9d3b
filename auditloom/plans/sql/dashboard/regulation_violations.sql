SELECT
    regulation_code, regulation_name, authority, country, rule_id, severity, severity_rank,
    application_id, application_name, remediation_status, run_id
FROM issues_by_application
JOIN regulations ON regulation_code = regulatory_scope
WHERE remediation_status <> 'Closed'
