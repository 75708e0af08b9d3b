SELECT
    batch_id,
    unnest(['id_format', 'stale_control_test', 'whole_table', 'always_raises']) AS check_name,
    count(*) AS total_records,
    unnest([
        count(*) FILTER (NOT regexp_full_match(application_id, 'APP-\d{8}')),
        count(*) FILTER (DATE '2026-08-03' - last_control_test_date_dt > 365),
        0,
        0
    ]) AS failed_count,
    unnest([TRUE, TRUE, FALSE, FALSE]) AS usable
FROM typed_records
WHERE dayfirst
GROUP BY batch_id
