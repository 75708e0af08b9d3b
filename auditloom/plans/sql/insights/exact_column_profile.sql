SELECT
    strftime(timezone('UTC', loaded_at), '%Y-%m') AS month,
    column_name,
    count(*) AS records,
    count(*) - count(value) AS "nulls",
    count(*) FILTER (trim(value, {{ white_space }}) = '') AS blanks,
    count(DISTINCT value) AS distinct_values
FROM audit_values
GROUP BY ALL
