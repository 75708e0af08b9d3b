SELECT name AS "lookup", rule_id, application_id, application_name, severity, remediation_status
FROM (
    SELECT
        *,
        severity = 'High' AS by_severity,
        rule_id = 'R009' AS by_rule,
        rule_id = 'R002' AND application_id = 'APP-00000000' AS by_application,
        rule_id = 'R009' AND run_id = 'no-such-run' AS other_run,
        rule_id = 'R009'' OR ''1''=''1' AS quoted
    FROM issues_by_application
)
UNPIVOT (matches FOR name IN (by_severity, by_rule, by_application, other_run, quoted))
WHERE matches
