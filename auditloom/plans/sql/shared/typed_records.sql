-- Every record twice: with its dates read day first, and month first.
WITH parsed AS (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(trunc(TRY_CAST(number AS DECIMAL(38, 18))) AS BIGINT)
            END
            FOR number IN [
                trim(privileged_access_count, {{ white_space }}),
                trim(open_high_vulnerabilities, {{ white_space }})
            ]
        ] AS counts,
        [
            CASE
                WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?')
                    THEN try_strptime(text, '%Y-%m-%d')
                WHEN NOT regexp_full_match(text, '\d\d?-\d\d?-\d{4}') THEN NULL
                WHEN dayfirst THEN try_strptime(text, '%d-%m-%Y')
                ELSE try_strptime(text, '%m-%d-%Y')
            END::DATE
            FOR text IN [
                last_control_test_date, evidence_submission_date, access_review_date,
                dr_test_date, exception_expiry_date
            ]
        ] AS dates
    FROM (SELECT *, unnest([TRUE, FALSE]) AS dayfirst FROM audit_records)
)
SELECT
    * EXCLUDE (counts, dates) REPLACE (
        coalesce(counts[1], 0) AS privileged_access_count,
        coalesce(counts[2], 0) AS open_high_vulnerabilities
    ),
    nullif(trim(application_id, {{ white_space }}), '') AS application_key,
    dates[1] AS last_control_test_date_dt,
    dates[2] AS evidence_submission_date_dt,
    dates[3] AS access_review_date_dt,
    dates[4] AS dr_test_date_dt,
    dates[5] AS exception_expiry_date_dt
FROM parsed
