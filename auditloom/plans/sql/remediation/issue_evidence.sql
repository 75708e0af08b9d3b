SELECT
    rule_id,
    coalesce(application_id, '<missing>') AS application_id,
    row_number() OVER (
        PARTITION BY rule_id, coalesce(application_id, '<missing>') ORDER BY record_id
    )::INT AS position,
    record_id
FROM rule_failures
SEMI JOIN newest_run USING (run_id)
QUALIFY position <= 5
