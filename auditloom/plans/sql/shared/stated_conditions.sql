SELECT DISTINCT expression
FROM (
    SELECT expression FROM rule_registry
    UNION ALL
    SELECT expression FROM rule_proposals
    UNION ALL
    SELECT texts['expression'] FROM reply_members WHERE task = 'failure_pattern'
)
WHERE expression IS NOT NULL
