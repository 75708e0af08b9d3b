SELECT
    message_id, outcome, rule_id, application_id, run_id,
    CASE outcome WHEN 'logged' THEN 'Remediate' END AS action_type,
    CASE outcome WHEN 'logged' THEN 'In Progress' END AS status,
    dimension AS issue_type,
    initiated_by, initiated_at,
    remediation_type AS remediation_details,
    CASE outcome WHEN 'logged' THEN email END AS notified_email,
    CASE outcome WHEN 'logged' THEN if(email IS NULL, 'Skipped: no contact on file', 'Queued') END
        AS notification_status
FROM judged_requests
LEFT JOIN recommend_remediation USING (run_id, rule_id)
LEFT JOIN issue_owner_contacts USING (rule_id, application_id)
WHERE topic = 'remediate'
