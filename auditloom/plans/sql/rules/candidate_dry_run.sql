SELECT
    proposal_id,
    {{ is_usable }} AS usable,
    count(record_id) AS total_records,
    count(record_id) FILTER ({{ condition_holds }}) AS matched_count
FROM rule_proposals
LEFT JOIN run_records USING (run_id)
WHERE status = 'pending'
GROUP BY proposal_id, expression
