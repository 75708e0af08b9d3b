SELECT expression FROM rule_registry WHERE expression IS NOT NULL
UNION
SELECT expression FROM rule_proposals WHERE status IN ('pending', 'approved') AND expression <> ''
