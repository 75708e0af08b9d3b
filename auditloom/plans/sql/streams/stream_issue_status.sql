SELECT
    run_id, rule_id, application_id, action_id, action_type, initiated_at,
    coalesce(status, 'Open') AS status,
    count(DISTINCT action_id) OVER issue AS actions
FROM remediation_actions
WHERE application_id IS NOT NULL
WINDOW issue AS (PARTITION BY run_id, rule_id, application_id)
QUALIFY row_number() OVER (issue ORDER BY initiated_at DESC, action_id DESC) = 1
