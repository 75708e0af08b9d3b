WITH sizes (source_name, row_count) AS (
    SELECT 'audit_records', count(*) FROM audit_records
    UNION ALL SELECT 'report_catalog', count(*) FROM report_catalog
    UNION ALL SELECT 'remediation_actions', count(*) FROM remediation_actions
    UNION ALL SELECT 'owner_contacts', count(*) FROM owner_contacts
    UNION ALL SELECT 'filing_calendar', NULL
)
SELECT
    source_name, row_count,
    nullif(count(column_name), 0) AS columns_count,
    CASE
        WHEN row_count IS NULL THEN 'unreadable'
        WHEN row_count = 0 THEN 'empty'
        WHEN bool_or(column_name = 'application_id') THEN 'accepted'
        ELSE 'missing_key'
    END AS verdict
FROM sizes
LEFT JOIN information_schema.columns ON table_name = source_name
GROUP BY source_name, row_count
