SELECT
    run_id, batch_id, confidence_score, projected_score,
    round(projected_score - confidence_score, 2) AS improvement
FROM run_scores
