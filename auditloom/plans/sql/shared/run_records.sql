SELECT * FROM run_settings JOIN typed_records USING (batch_id, dayfirst)
