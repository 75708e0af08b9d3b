WITH predicted AS (
    SELECT run_id, predicted_score
    FROM score_predictions
    WHERE run_id IN (SELECT run_id FROM model_replies WHERE task = 'score_prediction')
)
SELECT
    batch_id,
    run_id AS latest_run_id,
    run_timestamp AS latest_run_timestamp,
    confidence_score AS pre_confidence_score,
    coalesce(predicted_score, hopeful_score) AS post_confidence_score,
    predicted_score IS NOT NULL AS has_prediction
FROM run_scores
SEMI JOIN newest_run_per_batch USING (run_id)
LEFT JOIN predicted USING (run_id)
