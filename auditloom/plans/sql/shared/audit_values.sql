SELECT record_id, batch_id, loaded_at, column_name, value
FROM audit_records
UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, batch_id, loaded_at, source_file)))
)
