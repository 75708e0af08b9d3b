SELECT * FROM run_settings ORDER BY run_timestamp DESC, run_id DESC LIMIT 1
