SELECT
    message_id, outcome, rule_id, application_id, run_id, recommended_remediation,
    CASE outcome WHEN 'logged' THEN 'Ignore' END AS action_type,
    CASE outcome WHEN 'logged' THEN 'Closed' END AS status,
    dimension AS issue_type,
    initiated_by, initiated_at, initiated_at AS completed_at, note
FROM judged_requests
WHERE topic = 'ignore'
