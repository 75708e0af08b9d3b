SELECT
    join_key_value AS application_id, report_id, report_name, report_owner_team, consumers,
    source_rule_id AS rule_id, severity,
    CASE severity WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 ELSE 4 END
        AS severity_rank,
    impact_description
FROM target_impact
SEMI JOIN newest_run USING (run_id)
