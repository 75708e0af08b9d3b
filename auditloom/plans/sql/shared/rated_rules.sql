SELECT
    *,
    CASE severity WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 ELSE 4 END
        AS severity_rank,
    CASE severity WHEN 'Critical' THEN 75 WHEN 'High' THEN 85 WHEN 'Low' THEN 95 ELSE 90 END
        AS fix_percent,
    CASE severity WHEN 'Critical' THEN 75 WHEN 'High' THEN 85 WHEN 'Medium' THEN 90 ELSE 95 END
        AS hopeful_percent
FROM rule_registry
