WITH checked AS (
    SELECT
        run_id, record_id, rule_id, source_system, dimension,
        strftime(timezone('UTC', loaded_at), '%Y-%m') AS month
    FROM run_records SEMI JOIN newest_run_per_batch USING (run_id), rule_registry
)
SELECT
    (3 - grouping(month) - grouping(source_system) - grouping(dimension))::INT AS level,
    month, source_system, dimension,
    count(*) AS checks,
    count(fails) AS failed_checks,
    100 * (checks - failed_checks) / checks AS pass_percentage
FROM checked
LEFT JOIN (SELECT run_id, record_id, rule_id, TRUE AS fails FROM rule_failures)
    USING (run_id, record_id, rule_id)
GROUP BY ROLLUP (month, source_system, dimension)
HAVING checks > 0
