SELECT batch_id, column_name, value, count(*) AS records
FROM audit_values
WHERE coalesce(value, '') NOT IN ('Yes', 'No')
    AND column_name IN (
        'evidence_submitted', 'access_review_completed', 'privileged_access_approved',
        'mfa_enabled', 'encryption_at_rest', 'backup_enabled', 'policy_exception'
    )
GROUP BY ALL
