SELECT
    'issues' AS panel,
    row_number() OVER (ORDER BY severity_rank, rule_id, application_id)::INT AS position,
    rule_id AS item,
    application_id AS detail
FROM issues_by_application
QUALIFY position <= 6
UNION ALL
SELECT
    'regulations',
    row_number() OVER (
        ORDER BY matches_active_dataset DESC NULLS LAST, country NULLS FIRST, regulation_code
    )::INT AS position,
    regulation_code,
    open_violation_count::VARCHAR
FROM regulation_exposure
QUALIFY position <= 6
UNION ALL
SELECT
    'impacts',
    row_number() OVER (ORDER BY severity_rank, application_id, report_id)::INT AS position,
    report_id,
    application_id
FROM apps_at_risk
QUALIFY position <= 5
UNION ALL
SELECT
    'history',
    row_number() OVER (
        ORDER BY event_time DESC, event_type NULLS FIRST, description NULLS FIRST
    )::INT AS position,
    event_type,
    description
FROM activity_log
QUALIFY position <= 50
