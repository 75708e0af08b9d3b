SELECT rule_id, period, count(*) AS failures, count(DISTINCT application_key) AS applications
FROM (
    SELECT *, unnest(['all', strftime(timezone('UTC', run_timestamp), '%Y-%m')]) AS period
    FROM rule_failures
)
GROUP BY ALL
