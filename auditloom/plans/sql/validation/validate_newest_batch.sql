-- runs: newest_batch_run
SELECT
    rule_summary.* EXCLUDE (run_id),
    rule_name,
    (SELECT count(*) FROM target_impact WHERE source_rule_id = rule_id) AS impact_rows,
    confidence_score,
    projected_score
FROM rule_summary
JOIN rule_registry USING (rule_id)
JOIN run_scores USING (run_id)
