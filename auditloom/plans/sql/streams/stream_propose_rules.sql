SELECT DISTINCT expression, 'pending' AS status
FROM screen_candidates
WHERE verdict IN ('kept', 'repeat') AND run_id IN (
    SELECT coalesce(nullif(run_id, ''), (SELECT run_id FROM newest_run))
    FROM decode_messages
    WHERE topic = 'validation-complete'
)
