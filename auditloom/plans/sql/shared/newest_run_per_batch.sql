SELECT *
FROM run_settings
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY run_timestamp DESC, run_id DESC) = 1
