WITH counted AS (
    SELECT rule_id, FALSE AS is_new, total_records AS total, failed_count
    FROM rule_summary
    SEMI JOIN newest_run USING (run_id)
    UNION ALL
    SELECT rule_id, TRUE, count(record_id), count(record_id) FILTER ({{ condition_holds }})
    FROM promote_rules
    LEFT JOIN run_records ON run_id = (SELECT run_id FROM newest_run)
    WHERE proposal_id IS NOT NULL
    GROUP BY rule_id
),
rated AS (
    SELECT
        *,
        coalesce((20000 * (total - failed_count) + total) // nullif(2 * total, 0), 0) AS after,
        CASE WHEN NOT is_new THEN after END AS before
    FROM counted
)
SELECT
    rule_id, is_new, failed_count,
    after / 100 AS pass_percentage,
    if(failed_count = 0, 'Passed', 'Failed') AS status,
    (SELECT (2 * sum(before) + count(before)) // (2 * count(before)) / 100 FROM rated)
        AS score_before,
    (SELECT (2 * sum(after) + count(after)) // (2 * count(after)) / 100 FROM rated) AS score_after
FROM rated
