WITH judged AS (
    SELECT
        *,
        numbers['predicted_post_confidence_score'] AS claimed,
        CASE
            WHEN total_failed_records = 0 THEN 'no_issues'
            WHEN claimed BETWEEN confidence_score AND 100 THEN 'model'
            ELSE 'fallback'
        END AS basis
    FROM run_scores
    LEFT JOIN (SELECT * FROM reply_members WHERE task = 'score_prediction') USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY replied_at DESC, reply_id DESC) = 1
)
SELECT
    run_id, batch_id, confidence_score,
    CASE basis
        WHEN 'no_issues' THEN confidence_score
        WHEN 'model' THEN round(claimed::VARCHAR::DECIMAL(30, 20), 2)::DOUBLE
        ELSE projected_score
    END AS predicted_score,
    basis,
    CASE basis WHEN 'model' THEN nullif(texts['rationale'], '') END AS model_rationale
FROM judged
