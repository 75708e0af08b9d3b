WITH unpacked AS (
    SELECT DISTINCT message_id, topic, published_at, try(decode(from_base64(payload))) AS text
    FROM service_messages
),
found AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object FROM unpacked
)
SELECT
    *,
    map_from_entries([
        (name, object ->> name) FOR name IN list_distinct(json_keys(object))
        IF json_type(object, name) = 'VARCHAR'
    ]) AS texts
FROM found
