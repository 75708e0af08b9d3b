-- (2a + b) // 2b is a / b rounded half up.
SELECT
    run_id, rule_summary.batch_id, run_timestamp,
    (2 * sum(round(pass_percentage * 100)::BIGINT) + count(*)) // (2 * count(*)) / 100
        AS confidence_score,
    coalesce(
        (200 * sum(100 * passed_count + fix_percent * failed_count) + sum(total_records))
            // nullif(2 * sum(total_records), 0) / 100,
        100
    ) AS projected_score,
    (200 * sum(100 * passed_count + hopeful_percent * failed_count) + sum(total_records))
        // nullif(2 * sum(total_records), 0) / 100 AS hopeful_score,
    count(*) FILTER (status = 'Failed') AS rules_failed,
    count(*) FILTER (status = 'Passed') AS rules_passed,
    max(total_records) AS total_records,
    sum(failed_count)::BIGINT AS total_failed_records
FROM rule_summary
JOIN rated_rules USING (rule_id)
JOIN run_settings USING (run_id)
GROUP BY ALL
