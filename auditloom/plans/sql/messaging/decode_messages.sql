SELECT
    message_id, topic,
    object IS NOT NULL AS decoded,
    texts['batch_id'] AS batch_id,
    texts['run_id'] AS run_id,
    texts['rule_id'] AS rule_id,
    texts['application_id'] AS application_id,
    texts['proposal_id'] AS proposal_id,
    texts['decision'] AS decision,
    texts['note'] AS note
FROM message_members
