SELECT
    rule_id,
    dense_rank() OVER (ORDER BY failed_count DESC, rule_id)::INT AS position,
    run_id, rule_name, rule.severity, rule.dimension, failed_count, total_records, pass_percentage,
    coalesce(action.status, 'Open') AS remediation_status,
    recommended_remediation,
    action_type AS last_action_type,
    completed_at AS last_action_completed_at
FROM rule_summary
SEMI JOIN newest_run USING (run_id)
JOIN rule_registry AS rule USING (rule_id)
LEFT JOIN remediation_actions AS action USING (run_id, rule_id)
WHERE failed_count > 0
QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY initiated_at DESC, action_id DESC) = 1
