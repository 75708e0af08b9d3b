SELECT
    batch_id, dataset_name, records_loaded, pre_confidence_score, post_confidence_score,
    round(coalesce(post_confidence_score, 0) - coalesce(pre_confidence_score, 0), 2) AS improvement,
    total_issues, open_issues, closed_issues,
    (SELECT count(*) FROM regulation_exposure WHERE matches_active_dataset) AS matching_regulations,
    (SELECT coalesce(sum(open_violation_count), 0)::BIGINT FROM regulation_exposure)
        AS open_violations,
    (SELECT count(DISTINCT regulation_code) FROM regulation_violations) AS regulations_violated
FROM issue_buckets
LEFT JOIN dataset_list ON position = 1
LEFT JOIN confidence_pre_post USING (batch_id)
WHERE bucket = 'total'
