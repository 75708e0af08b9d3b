WITH candidates AS (
    SELECT
        reply_id, run_id, run_timestamp, task AS source,
        coalesce(texts['expression'], '') AS expression,
        coalesce(numbers['confidence'], 0) AS confidence,
        if(
            task = 'failure_pattern',
            run_id IN (SELECT run_id FROM rule_failures),
            EXISTS (FROM drift_summary WHERE batch_id = run.batch_id AND mapping_name = subject)
        ) AS has_signal
    FROM standing_replies
    JOIN validation_runs AS run USING (run_id)
    WHERE task IN ('failure_pattern', 'target_drift')
),
judged AS (
    SELECT
        *,
        CASE
            WHEN NOT has_signal THEN 'no_signal'
            WHEN expression IN (FROM known_expressions) THEN 'known'
            WHEN confidence < 0.5 THEN 'low_confidence'
        END AS objection
    FROM candidates
)
SELECT
    reply_id, run_id, source, expression, confidence,
    coalesce(objection, if(row_number() OVER same = 1, 'kept', 'repeat')) AS verdict
FROM judged
WINDOW same AS (PARTITION BY expression, objection ORDER BY run_timestamp, run_id, source, reply_id)
