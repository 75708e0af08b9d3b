SELECT
    rule_id, application_id, run_id, rule_name, severity, severity_rank, dimension,
    application_name, business_owner, technology_owner, regulatory_scope,
    coalesce(status, 'Open') AS remediation_status,
    recommended_remediation,
    action_type AS last_action_type,
    completed_at AS last_action_completed_at,
    notified_email AS last_notified_email,
    notification_status AS last_notification_status
FROM (SELECT * REPLACE (coalesce(application_id, '<missing>') AS application_id) FROM rule_failures)
SEMI JOIN newest_run USING (run_id)
JOIN rated_rules USING (rule_id)
LEFT JOIN remediation_actions USING (run_id, rule_id, application_id)
QUALIFY row_number() OVER (
    PARTITION BY rule_id, application_id ORDER BY record_id, initiated_at DESC, action_id DESC
) = 1
