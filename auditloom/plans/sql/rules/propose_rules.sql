WITH kept AS (SELECT * FROM screen_candidates WHERE verdict = 'kept'),
matches AS (
    SELECT reply_id FROM kept JOIN run_records USING (run_id)
    WHERE source = 'failure_pattern' AND {{ condition_holds }}
    UNION ALL
    SELECT reply_id FROM kept JOIN validation_runs USING (run_id) JOIN target_drift USING (batch_id)
    WHERE source = 'target_drift'
)
SELECT
    reply_id, kept.run_id, source, 'pending' AS status, 'AI' AS created_by,
    coalesce(texts['rule_name'], 'AI Proposed Rule') AS rule_name,
    expression,
    coalesce(texts['severity'], 'Medium') AS severity,
    coalesce(texts['dimension'], 'Unknown') AS dimension,
    confidence,
    CASE source WHEN 'failure_pattern' THEN {{ is_usable }} END AS usable,
    (SELECT count(*) FROM matches WHERE reply_id = kept.reply_id) AS matched_count
FROM kept
JOIN reply_members USING (reply_id)
