SELECT
    batch_id,
    row_number() OVER (ORDER BY max(loaded_at) DESC, batch_id DESC) AS position,
    string_split(min(source_file), if(min(source_file) LIKE 'table://%', '.', '/'))[-1]
        AS dataset_name,
    min(source_file) AS source_file,
    max(loaded_at) AS uploaded_at,
    count(*) AS records_loaded,
    26::BIGINT AS columns_count,
    'United States' AS region
FROM audit_records
GROUP BY batch_id
