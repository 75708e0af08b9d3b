WITH series AS (
    SELECT
        *,
        step - row_number() OVER (PARTITION BY application_id, rule_id ORDER BY step) AS passes
    FROM failing_sightings
)
SELECT
    application_id, rule_id,
    row_number() OVER (PARTITION BY application_id, rule_id ORDER BY passes)::INT AS episode,
    count(*) AS sightings,
    min(seen_at) AS opened_at,
    max(seen_at) AS last_seen_at,
    last(next_seen_at ORDER BY step) AS resolved_at
FROM series
GROUP BY application_id, rule_id, passes
