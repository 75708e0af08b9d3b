WITH actions AS (
    SELECT run_id, rule_id, application_id, initiated_at, action_id, status FROM remediation_actions
    UNION ALL BY NAME
    SELECT
        run_id, rule_id, application_id, initiated_at, message_id,
        if(topic = 'ignore', 'Closed', 'In Progress') AS status
    FROM judged_requests
    WHERE outcome = 'logged'
),
states AS (
    SELECT
        regulatory_scope AS regulation_code,
        remediation_status <> 'Closed' AS was_open,
        status IS DISTINCT FROM 'Closed' AS is_open
    FROM issues_by_application
    LEFT JOIN actions USING (run_id, rule_id, application_id)
    QUALIFY row_number() OVER (
        PARTITION BY rule_id, application_id
        ORDER BY initiated_at DESC, message_id DESC NULLS LAST, action_id DESC
    ) = 1
)
SELECT
    regulation_code,
    count(*) FILTER (was_open) AS open_before,
    count(*) FILTER (is_open) AS open_after,
    count(*) FILTER (was_open AND NOT is_open) AS closed_now,
    count(*) FILTER (is_open AND NOT was_open) AS reopened
FROM (SELECT DISTINCT regulation_code FROM regulations)
LEFT JOIN states USING (regulation_code)
GROUP BY regulation_code
