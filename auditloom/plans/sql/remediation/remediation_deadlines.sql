WITH started AS (
    SELECT
        run_id, rule_id, application_id,
        min(initiated_at) FILTER (action_type = 'Remediate') AS started_at,
        list(initiated_at) FILTER (status = 'Closed') AS closings
    FROM remediation_actions
    WHERE application_id IS NOT NULL
    GROUP BY ALL
    HAVING started_at IS NOT NULL
)
SELECT
    run_id, rule_id, application_id, started_at,
    if(
        severity = 'Critical',
        started_at + to_hours(24),
        list_filter(
            [started_at + to_hours(24 * n) FOR n IN range(1, 30)],
            lambda moment: isodow(timezone('UTC', moment)) <= 5
        )[CASE severity WHEN 'High' THEN 3 WHEN 'Low' THEN 14 ELSE 7 END]
    ) AS due_at,
    list_min(list_filter(closings, lambda moment: moment >= started_at)) AS closed_at,
    CASE
        WHEN closed_at <= due_at THEN 'met'
        WHEN closed_at > due_at THEN 'late'
        WHEN due_at < TIMESTAMPTZ '2026-08-21 00:00:00+00' THEN 'overdue'
        ELSE 'running'
    END AS state
FROM started
LEFT JOIN rule_registry USING (rule_id)
