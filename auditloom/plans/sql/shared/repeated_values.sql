SELECT record_id, column_name
FROM audit_values
WHERE trim(value, {{ white_space }}) <> ''
    AND column_name IN (SELECT lower(expression) FROM rule_registry WHERE rule_type = 'unique')
QUALIFY count(*) OVER (PARTITION BY batch_id, column_name, trim(value, {{ white_space }})) > 1
