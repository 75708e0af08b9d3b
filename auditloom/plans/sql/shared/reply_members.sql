-- The object is the shortest valid text from the first opening brace to a closing one.
WITH cut AS (
    SELECT *, string_split(regexp_extract(reply_text, '(?s)\{.*'), '}') AS pieces
    FROM model_replies
),
found AS (
    SELECT
        * EXCLUDE (pieces),
        list_filter(
            [array_to_string(pieces[:n], '}') || '}' FOR n IN range(1, len(pieces))],
            lambda text: json_valid(text)
        )[1] AS object
    FROM cut
)
SELECT
    *,
    map_from_entries([
        (name, object ->> name) FOR name IN list_distinct(json_keys(object))
        IF json_type(object, name) = 'VARCHAR'
    ]) AS texts,
    map_from_entries([
        (name, TRY_CAST(object ->> name AS DOUBLE)) FOR name IN list_distinct(json_keys(object))
        IF regexp_full_match(object ->> name, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    ]) AS numbers
FROM found
