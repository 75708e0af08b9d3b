SELECT
    run_id, batch_id, run_timestamp, confidence_score, rules_failed, rules_passed,
    rules_failed + rules_passed AS rules_evaluated,
    total_failed_records,
    CASE
        WHEN confidence_score >= 85 THEN 'Excellent'
        WHEN confidence_score >= 65 THEN 'Moderate'
        ELSE 'Needs Attention'
    END AS band
FROM run_scores
