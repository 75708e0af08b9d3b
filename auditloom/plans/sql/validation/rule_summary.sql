WITH counted AS (
    SELECT
        run_id, rule_id, batch_id, severity, dimension,
        (SELECT count(*) FROM audit_records WHERE batch_id = run.batch_id) AS total_records,
        (SELECT count(*) FROM rule_failures WHERE run_id = run.run_id AND rule_id = rule.rule_id)
            AS failed_count
    FROM run_settings AS run, rule_registry AS rule
)
SELECT
    *,
    total_records - failed_count AS passed_count,
    coalesce((20000 * passed_count + total_records) // nullif(2 * total_records, 0) / 100, 0)
        AS pass_percentage,
    if(failed_count = 0, 'Passed', 'Failed') AS status
FROM counted
