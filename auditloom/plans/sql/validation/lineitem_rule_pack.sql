WITH judged AS (
    SELECT
        count(l_linenumber) OVER (PARTITION BY l_orderkey, l_linenumber) > 1 AS L001,
        (l_quantity BETWEEN 1 AND 50) IS NOT TRUE AS L002,
        (l_returnflag IN ('A', 'N', 'R')) IS NOT TRUE AS L003,
        l_returnflag = 'R' AND l_linestatus IS DISTINCT FROM 'F' AS L004,
        l_shipdate::DATE > DATE '2001-01-01' AS L005,
        l_orderkey NOT IN (SELECT o_orderkey FROM orders) AS L006
    FROM lineitem
)
SELECT
    rule_id,
    count(*) AS total_records,
    count(*) FILTER (fails) AS failed_count,
    total_records - failed_count AS passed_count,
    (20000 * passed_count + total_records) // (2 * total_records) / 100 AS pass_percentage,
    if(failed_count = 0, 'Passed', 'Failed') AS status
FROM judged
UNPIVOT INCLUDE NULLS (fails FOR rule_id IN (L001, L002, L003, L004, L005, L006))
GROUP BY rule_id
