-- runs: announced_batch_runs
SELECT
    batch_id, total_records, rules_failed, total_failed_records, confidence_score, projected_score,
    (SELECT count(*) FROM target_impact WHERE run_id = run.run_id) AS impact_rows
FROM run_scores AS run
