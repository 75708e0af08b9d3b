SELECT
    bucket,
    count(*) FILTER (remediation_status <> 'Closed') AS open_issues,
    count(*) FILTER (remediation_status = 'Closed') AS closed_issues,
    count(remediation_status) AS total_issues
FROM (VALUES ('critical', 1, 1), ('warning', 2, 3), ('info', 4, 4), ('total', 1, 4))
    AS buckets (bucket, worst, best)
LEFT JOIN issues_by_application ON severity_rank BETWEEN worst AND best
GROUP BY bucket
