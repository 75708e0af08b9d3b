WITH unresolved AS (
    SELECT rule_id, trim(application_id, {{ white_space }}) AS application_id
    FROM issues_by_application
    WHERE remediation_status <> 'Closed'
),
readers AS (
    SELECT *, trim(unnest(string_split(consumers, ';')), {{ white_space }}) AS consumer
    FROM apps_at_risk
    SEMI JOIN unresolved USING (rule_id, application_id)
)
SELECT
    consumer,
    count(DISTINCT report_id) AS reports,
    count(DISTINCT application_id) AS applications,
    count(DISTINCT (rule_id, application_id)) AS issues,
    min(severity_rank) AS worst_rank
FROM readers
WHERE consumer <> ''
GROUP BY consumer
