SELECT
    proposal_id,
    if(status = 'pending', 'pending', 'test') AS split,
    nullif(status, 'pending') = 'approved' AS approved
FROM rule_proposals
WHERE status = 'pending'
    OR status IN ('approved', 'rejected') AND created_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
