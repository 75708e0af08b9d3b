SELECT
    reply_id,
    object IS NOT NULL AS parsed,
    texts['rule_name'] AS rule_name,
    texts['expression'] AS expression,
    texts['remediation_type'] AS remediation_type,
    texts['affected_pattern'] AS affected_pattern,
    numbers['confidence'] AS confidence,
    numbers['predicted_post_confidence_score'] AS predicted_score
FROM reply_members
