SELECT
    rule_summary.run_id, rule_id, failed_count,
    coalesce(texts['remediation_type'], 'requires_manual_review') AS remediation_type,
    texts['recommended_remediation'] AS model_advice
FROM rule_summary
LEFT JOIN standing_replies AS reply
    ON reply.run_id = rule_summary.run_id AND subject = rule_id AND task = 'remediation'
WHERE status = 'Failed'
