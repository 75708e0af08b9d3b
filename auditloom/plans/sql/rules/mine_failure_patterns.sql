WITH patterns AS (
    SELECT
        run_id,
        premise.column_name || ' = ''' || replace(premise.value, '''', '''''') || ''' AND '
            || flag.column_name || ' IS DISTINCT FROM ''' || answer || '''' AS expression,
        count(*) AS support,
        count(*) FILTER (flag.value IS DISTINCT FROM answer) AS matched_count,
        count(*) FILTER (flag.value IS DISTINCT FROM answer AND fails) AS failing_matches
    FROM newest_run_per_batch
    JOIN audit_values AS premise USING (batch_id)
    JOIN (SELECT *, unnest(['Yes', 'No']) AS answer FROM audit_values) AS flag USING (record_id)
    LEFT JOIN (SELECT DISTINCT run_id, record_id, TRUE AS fails FROM rule_failures)
        USING (run_id, record_id)
    WHERE premise.value IS NOT NULL
        AND premise.column_name IN (
            'criticality', 'data_classification', 'regulatory_scope', 'app_status', 'source_system'
        )
        AND flag.column_name IN (
            'evidence_submitted', 'access_review_completed', 'privileged_access_approved',
            'mfa_enabled', 'encryption_at_rest', 'backup_enabled', 'dr_test_completed',
            'policy_exception'
        )
    GROUP BY ALL
)
SELECT *, 1 - matched_count / support AS confidence
FROM patterns
ANTI JOIN known_expressions USING (expression)
WHERE support >= 20 AND 10 * matched_count <= support AND failing_matches >= 1
QUALIFY row_number() OVER (
    PARTITION BY run_id ORDER BY failing_matches DESC, matched_count / support, expression
) = 1
