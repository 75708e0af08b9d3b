SELECT
    message_id,
    texts['proposal_id'] AS proposal_id,
    coalesce(texts['rule_name'], 'unknown') AS rule_name,
    texts['source'] AS source,
    texts['expression'] AS expression,
    CASE WHEN json_type(object, 'confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (object ->> 'confidence')::DOUBLE
    END AS confidence,
    CASE WHEN json_type(object, 'matched_count') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(object ->> 'matched_count' AS BIGINT)
    END AS matched_count
FROM message_members
WHERE topic = 'new-proposal' AND object IS NOT NULL
