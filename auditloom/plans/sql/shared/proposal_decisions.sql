WITH earliest AS (
    SELECT proposal_id, message_id, published_at, texts, texts['decision'] = 'approve' AS approves
    FROM message_members
    JOIN rule_proposals ON proposal_id = texts['proposal_id'] AND status = 'pending'
    WHERE topic = 'review' AND texts['decision'] IN ('approve', 'reject')
    QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY published_at, message_id) = 1
)
SELECT
    *,
    CASE WHEN approves THEN printf(
        'R%03d',
        row_number() OVER (PARTITION BY approves ORDER BY published_at, message_id) + (
            SELECT coalesce(max(rule_id[2:]::BIGINT), 0)
            FROM rule_registry
            WHERE regexp_full_match(rule_id, 'R\d+')
        )
    ) END AS new_rule_id
FROM earliest
