WITH items AS (
    SELECT 'registry' AS origin, rule_id AS item_id, rule_type, expression FROM rule_registry
    UNION ALL
    SELECT 'proposal', proposal_id, 'expression', expression
    FROM rule_proposals
    WHERE status = 'pending'
),
layout AS (SELECT list(DISTINCT column_name) AS names FROM audit_values)
SELECT
    origin, item_id,
    CASE rule_type
        WHEN 'expression' THEN {{ is_usable }}
        WHEN 'unique' THEN list_contains(names, lower(expression))
    END IS TRUE AS usable,
    list_sort(list_intersect(names, [
        regexp_replace(lower(word), '_dt$', '')
        FOR word IN regexp_extract_all(
            regexp_replace(if(usable, expression, ''), '''[^'']*''', '', 'g'), '\w+'
        )
    ])) AS columns_used
FROM items, layout
