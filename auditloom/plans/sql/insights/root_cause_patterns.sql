WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id, column_name, value) AS holders
    FROM audit_values
    WHERE value IS NOT NULL AND column_name IN (
        'criticality', 'data_classification', 'regulatory_scope', 'app_status', 'source_system',
        'business_owner', 'technology_owner'
    )
),
supported AS (
    SELECT run_id, rule_id, column_name, value, holders, count(*) AS support
    FROM rule_failures
    JOIN held USING (record_id)
    JOIN rule_registry_check ON origin = 'registry' AND item_id = rule_id
    WHERE NOT list_contains(columns_used, column_name)
    GROUP BY ALL
),
strongest AS (
    SELECT supported.*
    FROM supported
    JOIN rule_summary USING (run_id, rule_id)
    WHERE support >= 5
        AND 10 * support >= failed_count
        AND support * total_records > failed_count * holders
    QUALIFY row_number() OVER (
        PARTITION BY run_id, rule_id
        ORDER BY support / holders DESC, support DESC, column_name, value
    ) = 1
)
SELECT
    run_id, rule_id, failed_count,
    coalesce(column_name, 'Unknown') AS column_name,
    value,
    coalesce(support, 0) AS support,
    coalesce(support, 0) / failed_count AS confidence,
    support / failed_count / (holders / total_records) AS lift
FROM rule_summary
SEMI JOIN newest_run_per_batch USING (run_id)
LEFT JOIN strongest USING (run_id, rule_id)
WHERE status = 'Failed'
