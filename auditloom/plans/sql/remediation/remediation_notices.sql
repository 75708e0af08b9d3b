SELECT
    message_id, request.rule_id, request.application_id,
    notified_email AS recipient,
    coalesce(nullif(application_name, ''), request.application_id) AS app_label,
    CASE severity
        WHEN 'Critical' THEN '24 hours'
        WHEN 'High' THEN '3 business days'
        WHEN 'Low' THEN '14 business days'
        ELSE '7 business days'
    END AS sla
FROM remediate_issues
JOIN judged_requests AS request USING (message_id)
WHERE notification_status = 'Queued'
