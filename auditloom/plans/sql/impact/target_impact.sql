SELECT
    run_id, rule_id AS source_rule_id, mapping_name, application_key AS join_key_value,
    coalesce(severity, 'Medium') AS severity,
    coalesce(impact_description, '') AS impact_description,
    report_id, report_name, report_owner_team, consumers
FROM rule_failures
JOIN (SELECT *, unnest(trigger_rule_ids) AS rule_id FROM impact_mappings) USING (rule_id)
JOIN report_catalog ON report_catalog.application_id = application_key
WHERE target_table = 'report_catalog' AND join_key = 'application_id'
