SELECT
    proposal_id, status,
    row_number() OVER (PARTITION BY status ORDER BY created_at DESC, proposal_id DESC) AS position,
    source, rule_name, confidence, created_at,
    row_number() OVER (ORDER BY created_at DESC, proposal_id DESC) = 1 AS is_latest
FROM rule_proposals
