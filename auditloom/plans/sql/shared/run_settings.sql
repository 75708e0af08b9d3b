SELECT
    run_id, batch_id, run_timestamp,
    coalesce(assessment_date, timezone('UTC', run_timestamp)::DATE) AS assessment_date,
    coalesce(dayfirst, FALSE) AS dayfirst
FROM validation_runs
