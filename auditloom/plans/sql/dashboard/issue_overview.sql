SELECT
    severity,
    count(*) FILTER (status = 'Failed') AS rules_with_issues,
    sum(failed_count)::BIGINT AS failed_records
FROM rule_summary
SEMI JOIN newest_run USING (run_id)
GROUP BY severity
