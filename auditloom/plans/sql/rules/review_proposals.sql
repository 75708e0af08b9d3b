SELECT proposal_id, status, reviewed_by, reviewed_at, reviewer_note, approved_rule_id
FROM rule_proposals
ANTI JOIN proposal_decisions USING (proposal_id)
UNION ALL
SELECT
    proposal_id,
    if(approves, 'approved', 'rejected'),
    coalesce(nullif(trim(texts['reviewer'], {{ white_space }}), ''), 'unknown'),
    published_at,
    coalesce(trim(texts['note'], {{ white_space }}), ''),
    coalesce(new_rule_id, approved_rule_id)
FROM rule_proposals
JOIN proposal_decisions USING (proposal_id)
