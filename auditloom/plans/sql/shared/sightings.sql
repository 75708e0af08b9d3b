SELECT
    application_key AS application_id, batch_id, run_id,
    max(loaded_at) AS seen_at,
    row_number() OVER history AS step,
    lead(max(loaded_at)) OVER history AS next_seen_at
FROM run_records
SEMI JOIN newest_run_per_batch USING (run_id)
WHERE application_key IS NOT NULL
GROUP BY application_key, batch_id, run_id
WINDOW history AS (PARTITION BY application_key ORDER BY max(loaded_at), batch_id)
