WITH RECURSIVE named AS (
    SELECT DISTINCT
        application_key AS id,
        translate(
            trim(regexp_replace(application_name, '[' || {{ white_space }} || ']+', ' ', 'g'), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS name
    FROM typed_records
),
links AS (
    SELECT DISTINCT a.id, b.id AS other
    FROM named AS a
    JOIN named AS b ON a.name = b.name AND a.name <> '' AND a.id <> b.id
),
reached (id, origin) AS (
    SELECT id, id FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT
    id AS application_id,
    min(origin) AS group_id,
    count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY id
