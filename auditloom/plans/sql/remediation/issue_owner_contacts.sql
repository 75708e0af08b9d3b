WITH addressed AS (
    SELECT
        *,
        (SELECT min(email) FROM owner_contacts WHERE owner_name = nullif(business_owner, ''))
            AS business,
        (SELECT min(email) FROM owner_contacts WHERE owner_name = nullif(technology_owner, ''))
            AS technology
    FROM issues_by_application
)
SELECT
    rule_id, application_id,
    CASE WHEN business IS NOT NULL THEN 'business' WHEN technology IS NOT NULL THEN 'technology' END
        AS matched_role,
    CASE matched_role
        WHEN 'business' THEN business_owner
        WHEN 'technology' THEN technology_owner
    END AS matched_owner,
    coalesce(business, technology) AS email
FROM addressed
