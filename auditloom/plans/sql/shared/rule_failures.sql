SELECT rule_id, run_records.*
FROM run_records
JOIN rule_registry ON rule_type = 'expression' AND {{ condition_holds }}
UNION ALL
SELECT rule_id, run_records.*
FROM run_records
JOIN repeated_values USING (record_id)
JOIN rule_registry ON rule_type = 'unique' AND lower(expression) = column_name
