WITH RECURSIVE candidates AS (
    SELECT expression, min(proposal_id) AS proposal_id
    FROM rule_proposals
    WHERE status = 'pending'
    GROUP BY expression
),
caught AS (
    SELECT DISTINCT record_id FROM rule_failures SEMI JOIN newest_run_per_batch USING (run_id)
),
uncaught AS MATERIALIZED (
    SELECT list(expression) AS matches
    FROM run_records
    SEMI JOIN newest_run_per_batch USING (run_id)
    ANTI JOIN caught USING (record_id)
    JOIN candidates ON {{ condition_holds }}
    GROUP BY record_id
),
picks (adopted, newly_caught, caught_total) AS (
    SELECT []::VARCHAR[], 0::BIGINT, count(*) FROM caught
    UNION ALL
    (
        SELECT list_append(adopted, expression), count(*), caught_total + count(*)
        FROM (
            SELECT adopted, caught_total, unnest(matches) AS expression
            FROM picks
            JOIN uncaught ON NOT list_has_any(matches, adopted)
            WHERE len(adopted) < 10
        )
        GROUP BY adopted, caught_total, expression
        ORDER BY count(*) DESC, expression
        LIMIT 1
    )
)
SELECT len(adopted)::INT AS round, expression, proposal_id, newly_caught, caught_total
FROM picks
JOIN candidates ON expression = adopted[-1]
