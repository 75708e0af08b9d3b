SELECT
    message_id, topic,
    CASE
        WHEN coalesce(texts['application_id'], '') = '' THEN 'missing_key'
        WHEN issue.run_id IS NOT NULL THEN 'logged'
        ELSE 'not_found'
    END AS outcome,
    texts['rule_id'] AS rule_id,
    texts['application_id'] AS application_id,
    issue.* EXCLUDE (rule_id, application_id),
    CASE outcome WHEN 'logged' THEN coalesce(texts['initiated_by'], 'dashboard-user') END
        AS initiated_by,
    CASE outcome WHEN 'logged' THEN published_at END AS initiated_at,
    CASE outcome WHEN 'logged' THEN texts['note'] END AS note
FROM message_members
LEFT JOIN issues_by_application AS issue
    ON issue.rule_id = texts['rule_id']
    AND issue.application_id = nullif(texts['application_id'], '')
    AND coalesce(texts['run_id'], '') IN ('', issue.run_id)
WHERE topic IN ('remediate', 'ignore')
