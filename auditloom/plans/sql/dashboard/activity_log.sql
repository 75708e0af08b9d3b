SELECT
    run_timestamp AS event_time,
    'Validation Run' AS event_type,
    'Run ' || run_id || ': ' || regexp_replace(confidence_score::VARCHAR, '\.0$', '')
        || '% avg pass rate, ' || total_failed_records || ' failed records' AS description,
    'System' AS actor,
    NULL AS status
FROM confidence_trend
UNION ALL
SELECT
    created_at,
    'AI Proposal (' || source || ')',
    rule_name || ' -- confidence ' || regexp_replace(confidence::VARCHAR, '\.0$', ''),
    created_by,
    status
FROM rule_proposals
