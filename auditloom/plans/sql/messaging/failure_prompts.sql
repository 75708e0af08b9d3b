SELECT
    run_id,
    list(rule_id ORDER BY rule_id, record_id)[:8] AS example_rule_ids,
    list(record_id ORDER BY rule_id, record_id)[:8] AS example_record_ids
FROM (
    SELECT run_id, rule_id, record_id
    FROM rule_failures
    QUALIFY row_number() OVER (PARTITION BY run_id, rule_id ORDER BY record_id) <= 2
)
GROUP BY run_id
