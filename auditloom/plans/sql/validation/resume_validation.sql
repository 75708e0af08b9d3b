SELECT
    run_id,
    (SELECT count(*) FROM rule_registry) AS summary_rows,
    (SELECT count(*) FROM rule_failures WHERE run_id = run.run_id) AS failure_rows,
    (SELECT count(*) FROM target_impact WHERE run_id = run.run_id) AS impact_rows,
    1::BIGINT AS prediction_rows
FROM validation_runs AS run
