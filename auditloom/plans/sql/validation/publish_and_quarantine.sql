WITH failed AS (
    SELECT
        record_id, list(rule_id ORDER BY rule_id) AS rule_ids,
        bool_or(rule.severity = 'Critical') AS blocked
    FROM rule_failures
    JOIN rule_registry AS rule USING (rule_id)
    WHERE run_id IN (SELECT run_id FROM newest_run_per_batch)
    GROUP BY record_id
)
SELECT
    record_id, batch_id, application_id, source_file,
    CASE
        WHEN batch_id NOT IN (SELECT batch_id FROM validation_runs) THEN 'unchecked'
        WHEN blocked THEN 'quarantined'
        ELSE 'published'
    END AS outcome,
    coalesce(rule_ids, []) AS failed_rule_ids
FROM audit_records
LEFT JOIN failed USING (record_id)
