WITH failing AS (
    SELECT rule_id, record_id, count(*) OVER (PARTITION BY rule_id) AS failed
    FROM rule_failures
    SEMI JOIN newest_run_per_batch USING (run_id)
)
SELECT
    a.rule_id AS rule_a, b.rule_id AS rule_b, a.failed AS failed_a, b.failed AS failed_b,
    count(*) AS failed_both,
    failed_both / (failed_a + failed_b - failed_both) AS jaccard,
    failed_both = failed_a AS a_implies_b,
    failed_both = failed_b AS b_implies_a
FROM failing AS a
JOIN failing AS b ON a.record_id = b.record_id AND a.rule_id < b.rule_id
GROUP BY rule_a, rule_b, failed_a, failed_b
