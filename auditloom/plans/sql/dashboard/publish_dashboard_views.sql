SELECT 'confidence_trend' AS view_name, count(*) AS row_count FROM confidence_trend
UNION ALL SELECT 'issue_overview', count(*) FROM issue_overview
UNION ALL SELECT 'apps_at_risk', count(*) FROM apps_at_risk
UNION ALL SELECT 'activity_log', count(*) FROM activity_log
UNION ALL SELECT 'confidence_pre_post', count(*) FROM confidence_pre_post
UNION ALL SELECT 'issues_with_status', count(*) FROM issues_with_status
UNION ALL SELECT 'issues_detail', count(*) FROM issues_with_status
UNION ALL SELECT 'issues_by_application', count(*) FROM issues_by_application
UNION ALL SELECT 'regulation_violations', count(*) FROM regulation_violations
UNION ALL SELECT 'regulation_exposure', count(*) FROM regulation_exposure
UNION ALL SELECT 'dataset_summary', count(*) FROM dataset_list WHERE position = 1
