WITH uses AS (
    SELECT *, trim(unnest(string_split(data_fields_used, ';')), {{ white_space }}) AS field
    FROM report_catalog
),
doubts AS (
    SELECT application_key AS application_id, rule_id, unnest(columns_used) AS field
    FROM rule_failures
    SEMI JOIN newest_run USING (run_id)
    JOIN rule_registry_check ON origin = 'registry' AND item_id = rule_id
)
SELECT
    report_id, field,
    count(DISTINCT application_id) AS applications_at_risk,
    list_sort(list_distinct(list(rule_id))) AS rule_ids
FROM uses
JOIN doubts USING (application_id, field)
GROUP BY ALL
