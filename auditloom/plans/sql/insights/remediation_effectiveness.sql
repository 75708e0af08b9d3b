WITH taken AS (
    SELECT
        run_id, rule_id,
        trim(application_id, {{ white_space }}) AS application_id,
        last(action_type ORDER BY initiated_at, action_id) AS last_type
    FROM remediation_actions
    GROUP BY 1, 2, 3
)
SELECT
    rule_id,
    coalesce(last_type, 'None') AS action_type,
    count(*) AS cases,
    count(*) FILTER (fixed) AS fixed_cases,
    fixed_cases / cases AS fix_rate,
    fix_percent / 100 AS assumed_rate
FROM followed_failures
JOIN rated_rules USING (rule_id)
LEFT JOIN taken USING (run_id, rule_id, application_id)
GROUP BY rule_id, action_type, fix_percent
