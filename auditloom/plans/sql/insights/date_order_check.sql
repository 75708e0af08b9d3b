WITH readings AS (
    SELECT
        batch_id,
        try_strptime(value, '%d-%m-%Y') IS NOT NULL AS by_day,
        try_strptime(value, '%m-%d-%Y') IS NOT NULL AS by_month
    FROM audit_values
    WHERE ends_with(column_name, '_date') AND regexp_full_match(value, '\d\d?-\d\d?-\d{4}')
)
SELECT
    run_id, batch_id, dayfirst,
    count(*) FILTER (by_day AND NOT by_month) AS only_day_first,
    count(*) FILTER (by_month AND NOT by_day) AS only_month_first,
    if(dayfirst, only_month_first > only_day_first, only_day_first > only_month_first) AS suspect
FROM run_settings
LEFT JOIN readings USING (batch_id)
GROUP BY run_id, batch_id, dayfirst
