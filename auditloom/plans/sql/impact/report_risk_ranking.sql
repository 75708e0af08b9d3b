WITH reports AS (
    SELECT
        report_id,
        count(DISTINCT application_id) AS applications,
        count(DISTINCT application_id) FILTER (rule_id IS NOT NULL) AS applications_at_risk,
        count(DISTINCT application_id) FILTER (severity = 'Critical') AS critical_applications,
        list_sort(list_distinct(list(rule_id))) AS rule_ids
    FROM report_catalog
    LEFT JOIN apps_at_risk USING (report_id, application_id)
    GROUP BY report_id
)
SELECT
    report_id,
    row_number() OVER (ORDER BY critical_applications DESC, applications_at_risk DESC, report_id)
        AS position,
    applications, applications_at_risk, critical_applications,
    applications_at_risk / applications AS share_at_risk,
    rule_ids
FROM reports
