SELECT
    rule_id, rule_name, severity, dimension, rule_type, expression, description,
    NULL AS proposal_id
FROM rule_registry
UNION ALL
SELECT
    new_rule_id, rule_name,
    coalesce(nullif(severity, ''), 'High'),
    coalesce(nullif(dimension, ''), 'Unknown'),
    'expression', expression, description, proposal_id
FROM rule_proposals
JOIN proposal_decisions USING (proposal_id)
WHERE approves
